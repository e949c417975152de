"""Prune candidate set pairs using bitmaps of about one bit per element (Sandes, Teodoro and Melo 2020).

Each bit is the parity of the number of elements that hash to it. Shared elements cancel out, so the Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. A bitmap can be
folded to half its length with XOR.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazeframe.llm.batches import with_arrow_columns
from gazeframe.llm.columns import array_sum


def _build_parity_bitmap(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return np.packbits(np.bincount(hashes % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def with_bitmaps(sets_df: DataFrame, hashes_column: str) -> DataFrame:
    """Add each set's parity ``bitmap``, sized to the next power of two, and its half-length ``folded`` version."""

    def compute_bitmaps(hash_lists: pa.Array) -> list:
        hashes_and_widths = [
            (row.values.to_numpy(), max(128, 1 << len(row).bit_length()))
            for row in hash_lists
        ]
        return [
            [
                _build_parity_bitmap(hashes, n_bits // divisor)
                for hashes, n_bits in hashes_and_widths
            ]
            for divisor in (1, 2)
        ]

    return with_arrow_columns(
        sets_df,
        [F.col(hashes_column)],
        compute_bitmaps,
        "bitmap array<long>, folded array<long>",
    )


def may_be_similar(x: Column, y: Column, percent: int) -> Column:
    """Return false only if two sets cannot reach a Jaccard similarity of ``percent``.

    ``x`` and ``y`` are structs with ``size``, ``bitmap`` and ``folded`` fields.
    """

    def hamming_distance(a: Column, b: Column) -> Column:
        bit_counts = F.zip_with(a, b, lambda p, q: F.bit_count(p.bitwiseXOR(q)))
        return F.when(F.size(a) == F.size(b), array_sum(bit_counts))

    def is_within_threshold(n_differences: Column) -> Column:
        return (100 + percent) * n_differences <= (100 - percent) * (
            x["size"] + y["size"]
        )

    field_pairs = (("bitmap", "bitmap"), ("bitmap", "folded"), ("folded", "bitmap"))
    lower_bound = F.coalesce(
        *(hamming_distance(x[x_field], y[y_field]) for x_field, y_field in field_pairs),
        F.lit(0)
    )
    return is_within_threshold(F.abs(x["size"] - y["size"])) & is_within_threshold(
        lower_bound
    )
