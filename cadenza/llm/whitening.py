"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are turned into U B V', where B has two diagonals.  Each step takes one pass
over all rows: a task forms its part of X v, less what earlier steps found, and of X' u for the
result.  The long vectors u are never stored.  Each one is X a for a short vector a, so a task
works out its own part of all of them again, and a lost executor costs only its tasks.  Both the
u and the v are made orthogonal to all earlier ones in every step.  The singular values of B and
its right singular vectors then give the components and the deviations along them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.vectors import packed, summed, usual_size
from cadenza.session import materialized

#: Lengths below this share of all deviation count as nothing.
NOTHING = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Where the rows lie and how far they spread.

    The mean is ``base + excess / n``: whole numbers near it, and the exact rest.
    """

    n: int
    base: np.ndarray
    excess: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.base) - self.excess / max(1, self.n)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components.T / np.sqrt(self.variances)


def _orthogonal(vector: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - earlier.T @ (earlier @ vector)
    return vector


def _fresh(earlier: np.ndarray, size: int) -> np.ndarray:
    """A unit vector orthogonal to the earlier ones, the same in every run."""
    found = _orthogonal(np.random.default_rng(len(earlier)).standard_normal(size), earlier)
    return found / np.linalg.norm(found)


def bidiagonalise(blocks: DataFrame, size: int, centred, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Singular values, right singular vectors and the sum of squares of the centred rows.

    It takes a pass over the rows for each dimension, or fewer: it stops once the ``wanted``
    greatest values stand and all that is left together is less than the smallest of them.
    """
    total = summed(blocks, size, lambda rows: np.array([(centred(rows) ** 2).sum()]), 1)[0]
    least = NOTHING * np.sqrt(total)
    right = np.empty((0, size))   # the vectors v
    short = np.empty((0, size))   # the vectors a, with u = X a
    images = np.empty((0, size))  # X' u
    diagonal, above = [], []
    v, beta = _fresh(right, size), 0.0
    while total > 0:
        right = np.vstack([right, v])
        a = v - beta * short[-1] if len(short) else v

        def products(rows: np.ndarray, a=a, short=short) -> np.ndarray:
            x = centred(rows)
            u = x @ a
            return np.concatenate([x.T @ u, (x @ short.T).T @ u, [u @ u]])

        found = summed(blocks, size, products, size + len(short) + 1)
        image, overlap, square = found[:size], found[size:-1], found[-1]
        alpha = np.sqrt(max(0.0, square - overlap @ overlap))
        if alpha > least:
            short = np.vstack([short, (a - short.T @ overlap) / alpha])
            images = np.vstack([images, (image - images.T @ overlap) / alpha])
        else:  # X v lies in what was found already
            alpha = 0.0
            short, images = (np.vstack([m, np.zeros(size)]) for m in (short, images))
        diagonal.append(alpha)
        if len(right) == size:
            break
        rest = _orthogonal(images[-1], right)
        beta = np.linalg.norm(rest)
        if beta > least:
            v = rest / beta
        else:  # these directions are complete; go on with any other
            v, beta = _fresh(right, size), 0.0
        left, values, _ = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        unseen = total - np.square(diagonal).sum() - np.square(above).sum()
        if len(values) > wanted and unseen < values[wanted - 1] ** 2 and np.abs(beta * left[-1, :wanted]).max() < least:
            break
        above.append(beta)
    if not diagonal:
        return np.empty(0), np.empty((0, size)), 0.0
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:len(diagonal) - 1], 1))
    return values, turned @ right, total


def fit(vectors: DataFrame, vector_col: str, components: int = 32) -> tuple[Whitening, float]:
    """Mean, leading components and variances of all vectors, and how well they whiten.

    The second result is the largest entry, without its sign, of the covariance of the whitened
    rows minus the identity.  ``vectors`` has usable rows only.  Directions without any
    deviation are no components, so there can be fewer than asked for: none for an empty table or
    equal rows.  Repeated rows count each time.
    """
    size = usual_size(vectors, vector_col)
    if not size:
        return Whitening(0, *(np.empty(0),) * 2, np.empty((0, 0)), np.empty(0), 0.0), 0.0
    blocks = materialized(packed(vectors, vector_col, size), "packed-vectors")
    sums = summed(blocks, size, lambda rows: np.concatenate([rows.sum(axis=0), [len(rows)]]), size + 1)
    n = int(sums[-1])
    base = np.rint(sums[:-1] / n)
    excess = summed(blocks, size, lambda rows: (rows - base).sum(axis=0), size)
    at = Whitening(n, base, excess, np.empty((0, size)), np.empty(0), 0.0)
    values, found, total = bidiagonalise(blocks, size, at.centred, components)
    kept = int((values[:components] > 10 * NOTHING * np.sqrt(total)).sum())
    fitted = Whitening(n, base, excess, found[:kept], values[:kept] ** 2 / n, total / n)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

    if not kept:
        return fitted, 0.0
    held = summed(blocks, size, moments, kept * kept + kept) / n
    mean = held[kept * kept:]
    covariance = held[:kept * kept].reshape(kept, kept) - np.outer(mean, mean)
    return fitted, float(np.abs(covariance - np.eye(kept)).max())


def whitened(vectors: DataFrame, fitted: Whitening, vector_col: str, out_col: str = "whitened") -> DataFrame:
    """``vectors`` with the whitened coordinates in ``out_col`` (replaced if there), in falling order of variance.

    ``vectors`` has usable rows only.
    """
    @F.pandas_udf("array<double>")
    def coordinates(rows: pd.Series) -> pd.Series:
        return pd.Series(list(fitted.apply(np.stack(rows))) if len(rows) else [], dtype="object")

    return vectors.withColumn(out_col, coordinates(F.col(vector_col).cast("array<double>")))
