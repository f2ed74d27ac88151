"""Named queries for the clean table and each individual cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.jobs.history import CleanHistory
from offerlens.operators import cleaning
from offerlens.plans import inputs
from offerlens.plans.inputs import HISTORY_CTE
from offerlens.schema import DEDUPE_KEY
from offerlens.session import new_scratch_path

OBSERVATION = ("seq", "side", "timestamp", "id", "machine_id", "num_gpus", "dph_total")
SELECT_OBSERVATION = f"{HISTORY_CTE} SELECT {', '.join(OBSERVATION)}"

CLEAN_OFFERS_SQL = f"""{HISTORY_CTE}
SELECT side, ts, machine_id, num_gpus, seq, timestamp, id, host_id, dph_total, price_per_gpu
FROM clean
"""


def clean_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and read it back.

    The table has standard GPU counts only, one row per listing and minute, and the price per GPU.
    """
    history = CleanHistory(spark, new_scratch_path(spark, "clean"))
    history.rebuild(inputs.offers(spark, data_dir))
    value_cols = ("seq", "timestamp", "id", "host_id", "dph_total", "price_per_gpu")
    return history.read().select(*DEDUPE_KEY, *value_cols)


STANDARD_CONFIGS_SQL = (
    f"{SELECT_OBSERVATION} FROM history WHERE num_gpus IN (1, 2, 4, 8)"
)


def standard_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations with 1, 2, 4 or 8 GPUs."""
    return cleaning.filter_standard_configs(inputs.offers(spark, data_dir)).select(
        *OBSERVATION
    )


ALIGN_SNAPSHOTS_SQL = f"{SELECT_OBSERVATION}, ts FROM history"


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the minute-level timestamp used to join asks to bids to every observation."""
    return cleaning.align_snapshots(inputs.offers(spark, data_dir).select(*OBSERVATION))


DEDUPE_OFFERS_SQL = f"""{SELECT_OBSERVATION} FROM history
QUALIFY row_number() OVER (PARTITION BY side, ts, machine_id, num_gpus ORDER BY seq) = 1
"""


def dedupe_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first observation per listing and minute, including non-standard GPU counts."""
    return cleaning.dedupe_offers(align_snapshots(spark, data_dir)).select(*OBSERVATION)


UNIT_PRICE_SQL = f"""{SELECT_OBSERVATION}, dph_total / nullif(num_gpus, 0) AS price_per_gpu
FROM history
"""


def unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the price per GPU to every observation, including non-standard GPU counts."""
    return cleaning.with_unit_price(inputs.offers(spark, data_dir).select(*OBSERVATION))


SINGLE_CONFIG_SQL = f"{SELECT_OBSERVATION} FROM single"


def single_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean 1-GPU observations, whose prices are directly comparable."""
    return inputs.load_single_gpu_offers(spark, data_dir).select(*OBSERVATION)
