"""A lasting list of addresses whose rows no refresh may load again.

The list holds digests, not addresses. It is asked for by its path, since most layer folders
have none and their refreshes should not pay for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.operators.cleaning import with_clean_email
from layercake.operators.sketch import split_by_list
from layercake.sources.storage import table_if_any

#: A list of up to so many digests (about 100 bytes each) is sent to every task; a longer one is joined
#: with the few rows that may be in it.
BROADCAST_ROWS = 500_000


def address_digest(address: Column) -> Column:
    """The name under which a cleaned address stands in the list."""
    return F.sha2(address, 256)


def without_addresses(rows: DataFrame, listed: DataFrame, email_col: str = "email") -> DataFrame:
    """Rows whose cleaned address is not in ``listed`` (one ``digest`` a row); rows without a valid address stay."""
    listed = listed.select("digest")
    named = with_clean_email(rows.withColumn("_address", F.col(email_col)), "_address")
    named = named.withColumn("digest", address_digest(F.col("_address"))).drop("_address")
    if listed.count() <= BROADCAST_ROWS:
        return named.join(F.broadcast(listed), "digest", "left_anti").select(*rows.columns)
    others, perhaps_listed = split_by_list(named, "digest", listed)
    return others.unionByName(perhaps_listed.join(listed, "digest", "left_anti")).select(*rows.columns)


def without_suppressed(rows: DataFrame, path: str) -> DataFrame:
    """Rows whose cleaned e-mail is not in the list at ``path``; all rows where there is no list."""
    listed = table_if_any(rows.sparkSession, path)
    return rows if listed is None else without_addresses(rows, listed)
