"""Dataclasses that define a star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from starloom.operators.columns import present_columns, require_columns


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one member, and one surrogate key, per distinct value of `keys`.

    Attributes:
        name: the table name.
        id_column: the surrogate key column, in both the dimension and the fact table.
        keys: the natural key columns, compared with null-safe equality.
        attributes: columns copied from the member's first row.
        derived: computed columns, as Spark SQL expressions over keys and attributes.
        null_is_member: if false, a key with a null gets no member and its rows get a null id.
        keys_optional: if true, only the key columns present in the input are used.
    """

    name: str
    id_column: str
    keys: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    null_is_member: bool = True
    keys_optional: bool = False

    @property
    def value_columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.attributes, *self.derived)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id_column, *self.value_columns)

    def mandatory_columns(self, df: DataFrame) -> tuple[str, ...]:
        """Return the required input columns, including optional keys if `df` has none of them."""
        return (
            self.attributes if self._can_narrow(df) else (*self.keys, *self.attributes)
        )

    def fitted_to(self, df: DataFrame) -> "Dimension":
        """Return the dimension without the optional keys missing from `df`, warning about them."""
        if not self._can_narrow(df):
            return self
        return replace(self, keys=tuple(present_columns(df, self.keys)))

    def _can_narrow(self, df: DataFrame) -> bool:
        return self.keys_optional and not set(self.keys).isdisjoint(df.columns)


@dataclass(frozen=True)
class Star:
    """A star schema: dimensions in load order, and a fact table with one row per input row.

    `fact_columns` lists every dimension's id column and the input columns kept in the fact table.
    """

    dimensions: tuple[Dimension, ...]
    fact_name: str
    fact_columns: tuple[str, ...]

    def __post_init__(self):
        missing = [
            d.id_column for d in self.dimensions if d.id_column not in self.fact_columns
        ]
        if missing:
            raise ValueError("fact_columns lacks the id columns " + ", ".join(missing))

    @property
    def table_names(self) -> tuple[str, ...]:
        return (*[dimension.name for dimension in self.dimensions], self.fact_name)

    @property
    def id_columns(self) -> tuple[str, ...]:
        return tuple(dimension.id_column for dimension in self.dimensions)

    def columns_of(self, table_name: str) -> tuple[str, ...]:
        columns_by_table = {
            dimension.name: dimension.columns for dimension in self.dimensions
        }
        return {**columns_by_table, self.fact_name: self.fact_columns}[table_name]

    def keeping(self, *columns: str) -> "Star":
        """Return a copy with the given input columns prepended to the fact columns."""
        return replace(self, fact_columns=(*columns, *self.fact_columns))

    def require_input(self, df: DataFrame) -> None:
        """Check that `df` has the required columns, raising an error that lists any missing."""
        required = [name for d in self.dimensions for name in d.mandatory_columns(df)]
        required += [name for name in self.fact_columns if name not in self.id_columns]
        require_columns(df, dict.fromkeys(required))

    def fitted_to(self, df: DataFrame) -> "Star":
        """Validate `df` and return a copy of the star schema without the missing optional keys."""
        self.require_input(df)
        return replace(self, dimensions=tuple(d.fitted_to(df) for d in self.dimensions))
