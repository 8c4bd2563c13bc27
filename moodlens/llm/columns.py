"""Keep a caller's columns apart from an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Own:
    """A caller's table with its columns renamed to c0, c1, ..., so that no name of theirs can clash with ours."""

    def __init__(self, df: DataFrame):
        self.names = df.columns
        self.df = df.toDF(*[f"c{i}" for i in range(len(self.names))])

    def at(self, name: str) -> str:
        """The name under which a column of theirs goes here."""
        return f"c{self.names.index(name)}"

    def __getitem__(self, name: str) -> Column:
        return F.col(self.at(name))

    def back(self, *added: str) -> list[Column]:
        """The caller's columns under their names, but for those that the operator's added columns replace."""
        return [F.col(f"c{i}").alias(n) for i, n in enumerate(self.names) if n not in added]
