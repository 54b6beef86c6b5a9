"""Parameters of one look-back run and their validation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AGING_RATE = 0.65


def parse_decision_types(text: str) -> tuple[str, ...]:
    """Split a comma-separated decision list literally.

    Items are not trimmed (``"Churn, Renew"`` names ``"Churn"`` and
    ``" Renew"``); empty items are ignored.
    """
    return tuple(item for item in (text or "").split(",") if item != "")


@dataclass(frozen=True)
class LookbackSpec:
    """One immutable set of look-back parameters.

    decision_types: event types that count as a decision, compared exactly.
    bucket_seconds: width W of one timeline bucket.
    num_intervals: N; buckets 0 to N + 1 are kept, so N + 2 buckets in all.
    aging_seconds: unit U of the age weight.
    aging_rate: r in ``gap / (1 + r * floor(gap / U))``.
    """

    decision_types: tuple[str, ...]
    bucket_seconds: int
    num_intervals: int
    aging_seconds: int
    aging_rate: float = DEFAULT_AGING_RATE

    def __post_init__(self) -> None:
        problems = spec_problems(
            self.bucket_seconds, self.num_intervals, self.decision_types, self.aging_seconds
        )
        if problems:
            raise ValueError(f"invalid look-back spec: {', '.join(problems)}")
        object.__setattr__(self, "decision_types", tuple(self.decision_types))
        if self.aging_rate is None:
            object.__setattr__(self, "aging_rate", DEFAULT_AGING_RATE)

    @property
    def bucket_ms(self) -> int:
        return int(self.bucket_seconds) * 1000

    @property
    def aging_ms(self) -> int:
        return int(self.aging_seconds) * 1000

    @property
    def last_kept_bucket(self) -> int:
        """The oldest bucket that is still counted: N + 1."""
        return int(self.num_intervals) + 1

    @property
    def horizon_ms(self) -> int:
        """Gaps strictly below this are kept: (N + 2) * W."""
        return (int(self.num_intervals) + 2) * self.bucket_ms

    @classmethod
    def from_row(cls, row) -> "LookbackSpec":
        d = row.asDict() if hasattr(row, "asDict") else dict(row)
        return cls(
            decision_types=parse_decision_types(d["decision_types"]),
            bucket_seconds=int(d["bucket_seconds"]),
            num_intervals=int(d["num_intervals"]),
            aging_seconds=int(d["aging_seconds"]),
            aging_rate=DEFAULT_AGING_RATE if d.get("aging_rate") is None else float(d["aging_rate"]),
        )


def spec_problems(bucket_seconds, num_intervals, decision_types, aging_seconds) -> list[str]:
    """Names of the rules a parameter set breaks, in a fixed order."""
    items = (
        parse_decision_types(decision_types)
        if isinstance(decision_types, str) or decision_types is None
        else tuple(t for t in decision_types if t != "")
    )
    problems = []
    if bucket_seconds is None or bucket_seconds <= 0:
        problems.append("bucket_seconds")
    if num_intervals is None or num_intervals < 0:
        problems.append("num_intervals")
    if not items:
        problems.append("decision_types")
    if aging_seconds is None or aging_seconds <= 0:
        problems.append("aging_seconds")
    return problems


def validate_specs(specs: DataFrame) -> DataFrame:
    """Check every parameter set: ``spec_id, valid, problems``.

    ``problems`` lists, in order, ``bucket_seconds`` (width <= 0),
    ``num_intervals`` (N < 0), ``decision_types`` (no non-empty item) and
    ``aging_seconds`` (unit <= 0). A null aging rate means the default.
    """
    items = F.filter(F.split(F.coalesce(F.col("decision_types"), F.lit("")), ",", -1), lambda s: s != "")
    checks: list[tuple[str, Column]] = [
        ("bucket_seconds", F.coalesce(F.col("bucket_seconds") <= 0, F.lit(True))),
        ("num_intervals", F.coalesce(F.col("num_intervals") < 0, F.lit(True))),
        ("decision_types", F.size(items) == 0),
        ("aging_seconds", F.coalesce(F.col("aging_seconds") <= 0, F.lit(True))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return specs.select(
        F.col("spec_id"),
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
    )


def load_spec(specs: DataFrame, spec_id: int) -> LookbackSpec:
    """Read one parameter set from a specs table; the table is a handful of rows."""
    rows = specs.filter(F.col("spec_id") == spec_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"spec_id {spec_id} not found exactly once")
    return LookbackSpec.from_row(rows[0])
