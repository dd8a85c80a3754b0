"""A mapping of table names to DataFrames that are built lazily on access."""

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame


class LazyTables(Mapping[str, DataFrame]):
    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]) -> None:
        self._names = tuple(names)
        self._build = build

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(f"{name} is none of {', '.join(self._names)}")
        return self._build(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
