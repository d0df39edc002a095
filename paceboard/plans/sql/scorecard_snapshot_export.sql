SELECT DATE '2026-01-22' AS as_of, * FROM (__SCORECARD__) s
