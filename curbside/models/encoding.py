"""Feature encoding: numeric columns pass through and categorical columns are one-hot encoded."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col

from curbside.errors import SizeLimitError
from curbside.execution import collect_bounded
from curbside.models.tasks import PredictionTask

Category = str | bool | None

# Fleets, boroughs and flags have low cardinality. Exceeding this limit suggests that a column is not categorical.
MAX_CATEGORY_COMBINATIONS = 200_000

# Maximum feature vector size. The least-squares matrix grows quadratically and takes 32 MB at this size.
MAX_FEATURES = 2_000


@dataclass(frozen=True)
class Encoding:
    """The layout of a feature vector. Null is its own category, and unseen categories encode as all zeros."""

    numeric: Sequence[str]
    vocabularies: Mapping[str, Sequence[Category]]

    def __post_init__(self) -> None:
        if len(self.names) > MAX_FEATURES:
            raise SizeLimitError(f"More than {MAX_FEATURES:,} encoded features")

    @classmethod
    def learn(cls, train_df: DataFrame, task: PredictionTask) -> "Encoding":
        """Fit an encoding to the categories in the training data."""
        if not task.categorical:
            return cls.of_combinations([], task)
        combinations = train_df.select(*task.categorical).distinct()
        rows = collect_bounded(
            combinations, "combinations of categories", MAX_CATEGORY_COMBINATIONS
        )
        return cls.of_combinations(rows, task)

    @classmethod
    def of_combinations(
        cls, combinations: Sequence[Row], task: PredictionTask
    ) -> "Encoding":
        """Build an encoding from collected rows of category combinations."""
        return cls(
            task.numeric,
            {
                name: _sorted_categories(row[name] for row in combinations)
                for name in task.categorical
            },
        )

    @property
    def indicators(self) -> list[tuple[str, Category]]:
        """The (column, value) pair for each one-hot feature. These follow the numeric features in the vector."""
        return [
            (column, value)
            for column, values in self.vocabularies.items()
            for value in values
        ]

    @property
    def names(self) -> list[str]:
        """A name for each position, such as 'trip_distance' or 'taxi_type=green'."""
        return [
            *self.numeric,
            *(
                f"{column}={_format_category(value)}"
                for column, value in self.indicators
            ),
        ]

    def values(self) -> Column:
        """Return the feature vector as an array column of doubles."""
        indicators = [
            col(column).eqNullSafe(value) for column, value in self.indicators
        ]
        return array(
            *(value.cast("double") for value in [*map(col, self.numeric), *indicators])
        )


def _sorted_categories(values: Iterable[Category]) -> list[Category]:
    return sorted(set(values), key=lambda value: (value is None, value))


def _format_category(value: Category) -> str:
    if value is None:
        return "null"
    return value if isinstance(value, str) else str(value).lower()
