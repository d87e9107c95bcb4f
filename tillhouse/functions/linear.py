"""Column expressions for solving one small linear system per DataFrame row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def solve(augmented: Column) -> Column:
    """Solve Ax = b by Gauss-Jordan elimination on the rows of the augmented matrix [A | b].

    Assumes A is positive definite, so no row swaps are needed.
    """

    def eliminate(matrix: Column, pivot: Column) -> Column:
        pivot_row = matrix[pivot]

        def reduce_row(row: Column, index: Column) -> Column:
            factor = row[pivot] / pivot_row[pivot]
            scaled = F.transform(row, lambda value: value / pivot_row[pivot])
            eliminated = F.zip_with(row, pivot_row, lambda x, y: x - factor * y)
            return F.when(index == pivot, scaled).otherwise(eliminated)

        return F.transform(matrix, reduce_row)

    pivots = F.sequence(F.lit(0), F.size(augmented) - 1)
    reduced_matrix = F.aggregate(
        pivots, augmented.cast("array<array<double>>"), eliminate
    )
    return F.transform(reduced_matrix, lambda row: F.element_at(row, -1))
