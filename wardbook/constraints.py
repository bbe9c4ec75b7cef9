"""Warehouse table constraints. The storage layer doesn't enforce them, so jobs validate them."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Range:
    """Inclusive bounds on a column. Nulls are allowed."""

    name: str
    column: str
    low: int
    high: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must exist in a parent table. Only enforced keys can fail a load."""

    name: str
    column: str
    parent: str
    parent_column: str
    enforced: bool = True


@dataclass(frozen=True)
class TableRules:
    primary_key: str
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    ranges: tuple[Range, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.primary_key, *self.unique)

    @classmethod
    def from_dict(cls, data: dict) -> "TableRules":
        """Deserialize rules stored in a warehouse; the inverse of `dataclasses.asdict`."""
        return cls(
            primary_key=data["primary_key"],
            required=tuple(data["required"]),
            unique=tuple(data["unique"]),
            max_lengths=dict(data["max_lengths"]),
            ranges=tuple(Range(**rule) for rule in data["ranges"]),
            foreign_keys=tuple(ForeignKey(**rule) for rule in data["foreign_keys"]),
        )


class ConstraintViolation(Exception):
    """Raised when a job cannot publish because its output violates the table's constraints."""


MAX_AGE = 120
MAX_STAY_DAYS = 65_535

RULES = {
    "counties": TableRules(
        primary_key="county_code",
        unique=("county_name",),
        required=("county_code", "county_name", "created_at"),
        max_lengths={"county_code": 10, "county_name": 100},
    ),
    "facilities": TableRules(
        primary_key="facility_id",
        unique=("facility_name",),
        required=("facility_id", "facility_name", "county_code", "created_at"),
        max_lengths={"facility_code": 32, "facility_name": 255, "county_code": 10},
        foreign_keys=(
            ForeignKey("facility_county", "county_code", "counties", "county_code"),
        ),
    ),
    "payers": TableRules(
        primary_key="payer_code",
        unique=("display_name",),
        required=("payer_code", "display_name", "created_at"),
        max_lengths={"payer_code": 40, "display_name": 80},
    ),
    "discharges": TableRules(
        primary_key="discharge_id",
        required=("discharge_id", "facility_id", "created_at"),
        max_lengths={
            "gender": 10,
            "race_ethnicity": 50,
            "primary_diagnosis": 255,
            "payer": 40,
            "source_row_id": 64,
        },
        ranges=(
            Range("age_range", "age", 0, MAX_AGE),
            Range("stay_range", "length_of_stay", 0, MAX_STAY_DAYS),
            Range("charges_negative", "total_charges", 0),
        ),
        foreign_keys=(
            ForeignKey(
                "discharge_facility", "facility_id", "facilities", "facility_id"
            ),
            ForeignKey(
                "discharge_payer", "payer", "payers", "payer_code", enforced=False
            ),
        ),
    ),
}
