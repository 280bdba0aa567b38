"""Schema of a study table: its columns, their order and their allowed values."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

LABEL = "y"
TARGET_MAPPING = {"no": 0, "yes": 1}


@dataclass(frozen=True)
class NumericColumn:
    """An integer predictor with inclusive bounds; ``None`` means unbounded on that side."""

    name: str
    low: int | None = None
    high: int | None = None

    sql_type = "bigint"


@dataclass(frozen=True)
class CategoricalColumn:
    """A string column with a fixed set of levels, sorted by code point."""

    name: str
    levels: tuple[str, ...]

    sql_type = "string"

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError(f"{self.name} must have at least one level")
        object.__setattr__(self, "levels", tuple(sorted(self.levels)))


@dataclass(frozen=True)
class Feature:
    """A model input: a raw numeric column or a one-hot indicator for a categorical level."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"


@dataclass(frozen=True)
class DataSpec:
    """The predictors of a study in column order, followed by the no/yes label ``y``."""

    predictors: tuple[NumericColumn | CategoricalColumn, ...]

    label = CategoricalColumn(LABEL, tuple(TARGET_MAPPING))

    def __post_init__(self) -> None:
        duplicate_names = sorted(
            name for name, count in Counter(self.names).items() if count > 1
        )
        if duplicate_names:
            raise ValueError(
                f"A column is a number, a category or the label, never two of them: {duplicate_names}"
            )
        invalid_names = [name for name in self.names if not name.isidentifier()]
        if invalid_names:
            raise ValueError(f"Column names must be plain identifiers: {invalid_names}")

    @property
    def columns(self) -> tuple[NumericColumn | CategoricalColumn, ...]:
        return (*self.predictors, self.label)

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def predictor_names(self) -> list[str]:
        return [column.name for column in self.predictors]

    @property
    def numbers(self) -> list[NumericColumn]:
        return [
            column for column in self.predictors if isinstance(column, NumericColumn)
        ]

    @property
    def categories(self) -> list[CategoricalColumn]:
        return [
            column
            for column in self.predictors
            if isinstance(column, CategoricalColumn)
        ]

    @property
    def model_columns(self) -> list[str]:
        """Predictor names in the order used for feature indexing and tie-breaking: categorical columns first."""
        return [column.name for column in (*self.categories, *self.numbers)]

    @property
    def features(self) -> list[Feature]:
        """All features in index order: one indicator per allowed level, then the numeric columns."""
        indicators = [
            Feature(column.name, level)
            for column in self.categories
            for level in column.levels
        ]
        return indicators + [Feature(column.name) for column in self.numbers]

    def without(self, *names: str) -> DataSpec:
        """Return a copy of this spec without the given predictors."""
        unknown_names = sorted(set(names) - set(self.predictor_names))
        if unknown_names:
            raise ValueError(f"Not predictors: {unknown_names}")
        return DataSpec(
            tuple(column for column in self.predictors if column.name not in names)
        )


# Allowed categorical levels for call records. "unknown" is a regular level, not a missing value.
JOB_LEVELS = (
    "admin.",
    "blue-collar",
    "entrepreneur",
    "housemaid",
    "management",
    "retired",
    "self-employed",
    "services",
    "student",
    "technician",
    "unemployed",
    "unknown",
)
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
NO_YES = ("no", "yes")

CALLS = DataSpec(
    (
        NumericColumn("age", 0, 120),
        CategoricalColumn("job", JOB_LEVELS),
        CategoricalColumn("marital", ("divorced", "married", "single")),
        CategoricalColumn("education", ("primary", "secondary", "tertiary", "unknown")),
        CategoricalColumn("in_default", NO_YES),
        NumericColumn("balance"),
        CategoricalColumn("housing", NO_YES),
        CategoricalColumn("loan", NO_YES),
        CategoricalColumn("contact", ("cellular", "telephone", "unknown")),
        NumericColumn("call_day", 1, 31),
        CategoricalColumn("call_month", MONTHS),
        NumericColumn("duration", 0),
        NumericColumn("campaign", 1),
        NumericColumn("pdays", -1),
        NumericColumn("previous", 0),
        CategoricalColumn("poutcome", ("failure", "other", "success", "unknown")),
    )
)

# Duration is only known after the call ends, so it cannot be used to decide whom to call.
POST_CALL_COLUMNS = ("duration",)
PRECALL = CALLS.without(*POST_CALL_COLUMNS)
