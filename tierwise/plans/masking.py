"""A copy of the gold tables for analysts and testers that hides who the customers are.

Keys and numbers get replacements that only a secret could undo.  Equal values get equal
replacements, so joins and counts give what they give over the originals.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.plans.jobs import FROM_BRONZE_TABLES, write_gold
from tierwise.plans.layers import Layers
from tierwise.schemas import GOLD
from tierwise.sources.warehouse import Warehouse

LAYER = "masked"
"""Layer of the masked copies.  Its tables are not published under the names of the originals."""

_HALF = 0xFFFFFFFF


def _keyed_hash(secret: str, *parts: Column) -> Column:
    inner = F.sha2(F.concat_ws(":", F.lit(secret), *parts), 256)
    return F.sha2(F.concat_ws(":", F.lit(secret), inner), 256)


def masked_text(c: Column, secret: str, purpose: str) -> Column:
    """128 bits of a keyed hash in place of a text; NULL stays NULL."""
    return F.when(c.isNotNull(), F.substring(_keyed_hash(secret, F.lit(purpose), c), 1, 32))


def masked_number(c: Column, secret: str, purpose: str, rounds: int = 4) -> Column:
    """Another 64-bit number in place of a number, never the same for two; NULL stays NULL.

    A Feistel network: each round mixes a keyed hash of one half into the other, which can be
    undone with the secret, so no two numbers can meet."""
    left, right = F.shiftrightunsigned(c, 32), c.bitwiseAND(F.lit(_HALF))
    for n in range(rounds):
        mixed = F.conv(F.substring(_keyed_hash(secret, F.lit(f"{purpose}{n}"), right.cast("string")), 1, 8), 16, 10)
        left, right = right, left.bitwiseXOR(mixed.cast("bigint"))
    return F.shiftleft(left, 32).bitwiseOR(right)


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """The customer dimension without names, with replaced keys and numbers and only the years of its dates."""
    return customers.withColumns({
        "customer_key": masked_number(F.col("customer_key"), secret, "key"),
        "customer_id": masked_number(F.col("customer_id"), secret, "id"),
        "customer_number": masked_text(F.col("customer_number"), secret, "number"),
        "first_name": F.lit(None).cast("string"), "last_name": F.lit(None).cast("string"),
        "birthdate": F.trunc("birthdate", "year"), "create_date": F.trunc("create_date", "year"),
    })


def mask_sales(sales: DataFrame, secret: str) -> DataFrame:
    """The sales fact with the customer keys of :func:`mask_customers` and replaced order numbers."""
    return sales.withColumns({
        "customer_key": masked_number(F.col("customer_key"), secret, "key"),
        "order_number": masked_text(F.col("order_number"), secret, "order"),
    })


def copy_masked(gold: dict[str, DataFrame], wh: Warehouse, secret: str | None = None) -> dict[str, str]:
    """Write masked copies of the three gold tables and release them together.

    Without a ``secret``, one is drawn for this copy and forgotten.  Give one, kept apart from
    the copy, for replacements that stay the same from copy to copy.  It is part of the queries,
    so event logs of the run hold it.  Rows are dealt out anew and sorted by their replacements,
    since their old order would tell which customer or order came first.  They are dealt out before
    they are masked: replacements are longer than the originals and don't compress."""
    secret = secret or secrets.token_hex(32)
    masked = {
        "dim_customers": mask_customers(gold["dim_customers"].hint("rebalance"), secret).sortWithinPartitions("customer_key"),
        "dim_products": gold["dim_products"],
        "fact_sales": mask_sales(gold["fact_sales"].hint("rebalance"), secret).sortWithinPartitions("order_number"),
    }
    written = {name: wh.write(df.select(*GOLD[name].names), LAYER, name, release=False) for name, df in masked.items()}
    wh.release(*written.values())
    return written


def masked_gold_copy(spark: SparkSession, root: str) -> DataFrame:
    """Build the gold tables from the bronze tables in ``root`` and copy them with the customers'
    identities masked; return the copied customer dimension."""
    built = write_gold(Layers(spark, root), Warehouse.for_job(spark, FROM_BRONZE_TABLES, root))
    copies = Warehouse.for_job(spark, "masked_copy", root)
    return spark.read.parquet(copy_masked({name: spark.read.parquet(path) for name, path in built.items()}, copies)["dim_customers"])
