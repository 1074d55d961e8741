"""Deterministic sampling. Results depend only on the seed and the keys, never on row order or storage layout."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import quoted_col
from tabwright.functions.draws import DEFAULT_SEED, draw, is_sampled
from tabwright.operators.ordering import top_n_per_group


def sample_to_size(
    df: DataFrame,
    key: str,
    target_size: int = 1_000_000,
    seed: int = DEFAULT_SEED,
    key_count: int | None = None,
) -> DataFrame:
    """Sample each distinct key, with all its rows, with probability ``target_size / key_count``.

    Samples with the same seed are nested. Pass ``key_count`` if it is known, to avoid a distinct count.
    """
    if key_count is None:
        key_count = df.select(quoted_col(key)).distinct().count()
    return df.filter(is_sampled(key, target_size / max(key_count, 1), "sample", seed))


def sample_per_class(
    df: DataFrame,
    key: str,
    label: str,
    sizes: Mapping[int, int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a stratified sample of exactly ``sizes[class]`` rows per listed class, numbered in ``draw_no``.

    Classes with fewer rows are returned in full. ``df`` must have one row per key.
    """
    order_by = [draw(key, "class sample", seed), quoted_col(key)]
    target_size = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        quoted_col(label).cast("int")
    ]
    eligible = df.filter(quoted_col(label).isin(*sizes))
    ranked = top_n_per_group(
        eligible, [quoted_col(label)], order_by, max(sizes.values()), "draw_no"
    )
    return ranked.filter(F.col("draw_no") <= target_size)
