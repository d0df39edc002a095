"""Normalisation of hand-typed keys and labels.

The source systems disagree on case and trailing spaces. Codes are matched in
their key form (upper case, trailing spaces removed); labels such as event
names, channels, divisions, teams and tiers are compared in lower case without
trailing spaces. Display values keep their raw spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceboard.config import DEFAULT_CONFIG, ReportConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_form(c) -> Column:
    """Employee code in key form: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def label(c) -> Column:
    """Label compared ignoring case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def trimmed_label(c) -> Column:
    """Label in lower case with leading and trailing spaces removed."""
    return F.lower(F.trim(_col(c)))


def full_name(first, last) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def is_core_program(program, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True for core programs; null programs are neither core nor other."""
    p = F.lower(_col(program))
    cond = None
    for pattern in cfg.core_program_patterns:
        term = p.contains(pattern)
        cond = term if cond is None else (cond | term)
    return F.coalesce(cond, F.lit(False))


def is_other_program(program, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """True for a non-null program that is not core."""
    return _col(program).isNotNull() & ~is_core_program(program, cfg)


def program_class(program, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """'core', 'other' or null (for a null program)."""
    return (
        F.when(is_core_program(program, cfg), F.lit("core"))
        .when(_col(program).isNotNull(), F.lit("other"))
    )


def is_active(active_code, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(label(active_code) == F.lit(cfg.active_value), F.lit(False))


def in_plus_scope(division, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.lower(_col(division)).contains(cfg.plus_pattern), F.lit(False))


def in_refi_scope(division, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.lower(_col(division)).startswith(cfg.refi_prefix), F.lit(False))
