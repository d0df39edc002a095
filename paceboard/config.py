"""Business rules of the scorecard, gathered in one immutable object.

Every literal that decides which rows count (program patterns, division
scopes, event names, tier names and points, exclusions) lives here, so a
team can change a rule without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class ReportConfig:
    # Substrings (lower case) that mark a core loan program: cash-out and rate-and-term.
    core_program_patterns: tuple[str, ...] = ("yr co", "yr rt")
    # Division scopes: "plus" anywhere (production, cohort, headcount) and the
    # "refi plus" prefix (weekly activity, phone, scorecard spine).
    plus_pattern: str = "plus"
    refi_prefix: str = "refi plus"
    # The active flag value, compared ignoring case and trailing spaces.
    active_value: str = "y"
    # Event names (lower case) and the web channel used by the lead rules.
    web_channel: str = "web"
    web_lead_event: str = "web lead"
    router_call_event: str = "router call"
    transfer_in_event: str = "transfer in"
    transfer_out_event: str = "transfer out"
    credit_pull_event: str = "credit pull"
    pitch_event: str = "pitch"
    appraisal_events: tuple[str, ...] = ("appraisal order", "initial scrub cleared")
    # Cohort window: pre-process times between as_of - 60 days and as_of - 30 days.
    cohort_start_days: int = 60
    cohort_end_days: int = 30
    # Tier names (lower case) and the points each earns when reached; Minimum
    # missed earns -1.
    goal_tier: str = "goal"
    expectation_tier: str = "expectation"
    minimum_tier: str = "minimum"
    goal_points: int = 2
    expectation_points: int = 1
    minimum_points: int = 0
    below_minimum_points: int = -1
    # Scorecard exclusions: employee codes (compared in key form) and division
    # substrings (lower case).
    excluded_codes: tuple[str, ...] = field(default_factory=tuple)
    excluded_division_patterns: tuple[str, ...] = ("avp", "rookie")

    def with_excluded_codes(self, codes) -> "ReportConfig":
        return replace(self, excluded_codes=tuple(codes or ()))

    @property
    def tiers(self) -> tuple[str, str, str]:
        return (self.minimum_tier, self.expectation_tier, self.goal_tier)


DEFAULT_CONFIG = ReportConfig()


# Default as-of date of the report jobs, a Thursday inside the loaded data.
DEFAULT_AS_OF = "2026-01-22"
