"""Repeatable synthetic ledgers generated as distributed DataFrames.

Every value is derived from a 64-bit hash of ``(seed, purpose, key)``, so a
row depends only on its own key: the same seed gives the same rows however
Spark splits the work, and no step needs a global counter or a driver loop.

Child ids use fixed strides (two account slots per customer, 29 transaction
slots per account), so they are unique and ordered without a prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas

# Invented name parts: a name is an opening syllable followed by a closing one.
NAME_OPENINGS = (
    "ba", "be", "bri", "ca", "cho", "da", "de", "fa", "ga", "hel", "jo", "ka",
    "ke", "la", "lo", "ma", "mi", "na", "no", "pa", "ra", "ri", "sa", "so",
    "ta", "to", "va", "wi", "ya", "zo",
)
NAME_CLOSINGS = (
    "bar", "dell", "dor", "fen", "gan", "hurst", "kin", "lan", "ley", "lin",
    "mar", "mond", "nor", "ra", "rick", "ron", "sen", "ster", "ton", "vin",
    "well", "wyn", "zel", "zor",
)

FIRST_CUSTOMER_ID = 1000
FIRST_ACCOUNT_ID = 10000
FIRST_TRANSACTION_ID = 100
ACCOUNT_SLOTS = 2
TRANSACTION_SLOTS = 29
MIN_TRANSACTIONS, MAX_TRANSACTIONS = 22, 29
MIN_BALANCE, MAX_BALANCE = 1000.10, 1_000_000.00
MIN_AMOUNT = 10.00
OPEN_SPAN_YEARS = 30
DEFAULT_AS_OF = "2026-06-30 23:59:59"

_TWO_53 = 2**53
_TWO_32 = 2**32


def _hash(seed: int, purpose: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A double in [0, 1) determined by the seed, a purpose tag and the keys."""
    return F.pmod(_hash(seed, purpose, *keys), F.lit(_TWO_53)).cast("double") / float(_TWO_53)


def _pick(values, u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.get(arr, F.floor(u * len(values)).cast("int"))


def _name(seed: int, purpose: str, key: Column) -> Column:
    return F.initcap(
        F.concat(_pick(NAME_OPENINGS, uniform(seed, purpose + "-a", key)), _pick(NAME_CLOSINGS, uniform(seed, purpose + "-b", key)))
    )


def customers(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` customers with ids ``1000 .. 999 + n`` and invented, non-empty names."""
    ids = spark.range(FIRST_CUSTOMER_ID, FIRST_CUSTOMER_ID + n, numPartitions=partitions)
    cid = F.col("id")
    return ids.select(
        cid.alias("customer_id"),
        _name(seed, "first", cid).alias("first_name"),
        _name(seed, "last", cid).alias("last_name"),
    )


def uuid4_text(seed: int, purpose: str, key: Column) -> Column:
    """Lower-case version-4 UUID text built from an MD5 digest of the seed and key."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def accounts(customer_df: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One or two accounts per customer with UUID names, opening times and balances.

    ``account_id = 10000 + 2 * (customer_id - 1000) + k``; the opening time
    lies in the 30 years before ``as_of`` in whole seconds; the balance lies in
    1,000.10 to 1,000,000.00 with two decimals.
    """
    cid = F.col("customer_id")
    count = F.lit(1) + F.pmod(_hash(seed, "accounts", cid), F.lit(2)).cast("int")
    slots = customer_df.select(cid, F.explode(F.sequence(F.lit(0), count - 1)).alias("k"))
    aid = F.lit(FIRST_ACCOUNT_ID) + F.lit(ACCOUNT_SLOTS) * (cid - F.lit(FIRST_CUSTOMER_ID)) + F.col("k")
    with_id = slots.select(aid.cast("bigint").alias("account_id"), cid)
    a = F.col("account_id")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    span = F.timestamp_diff("SECOND", F.timestamp_add("YEAR", F.lit(-OPEN_SPAN_YEARS), as_of_ts), as_of_ts)
    offset = F.floor(uniform(seed, "open", a) * span).cast("bigint")
    cents = F.floor((F.lit(MIN_BALANCE) + uniform(seed, "balance", a) * (MAX_BALANCE - MIN_BALANCE)) * 100)
    return with_id.select(
        a,
        uuid4_text(seed, "account", a).alias("account_name"),
        F.timestamp_add("SECOND", -offset, as_of_ts).alias("acct_open_date"),
        (F.greatest(cents, F.lit(round(MIN_BALANCE * 100))) / 100.0).alias("acct_balance"),
        cid,
    )


def transactions(account_df: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """22 to 29 postings per account, each dated between the previous one and ``as_of``.

    The gap to ``as_of`` shrinks by a hashed 32-bit fraction at each step
    (``gap = gap * h >> 32``), so dates never decrease, the first is not
    before the opening time, and dates crowd toward ``as_of`` as in a live
    ledger. The chain is built inside each row with ``aggregate`` and then
    exploded, so no window or shuffle is needed.
    """
    a = F.col("account_id")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    start_gap = F.greatest(F.lit(0).cast("bigint"), F.timestamp_diff("SECOND", F.col("acct_open_date"), as_of_ts))
    count = F.lit(MIN_TRANSACTIONS) + F.pmod(_hash(seed, "count", a), F.lit(MAX_TRANSACTIONS - MIN_TRANSACTIONS + 1))
    steps = F.sequence(F.lit(0), count.cast("int") - 1)

    def step(acc: Column, i: Column) -> Column:
        previous = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.col("_start_gap"))
        fraction = F.pmod(_hash(seed, "date", a, i), F.lit(_TWO_32))
        return F.concat(acc, F.array(F.shiftright(previous * fraction, 32)))

    gaps = F.aggregate(steps, F.array().cast("array<bigint>"), step)
    chained = account_df.select(
        a, "acct_balance", start_gap.alias("_start_gap")
    ).select(a, "acct_balance", F.posexplode(gaps).alias("i", "gap"))
    tid = F.lit(FIRST_TRANSACTION_ID) + F.lit(TRANSACTION_SLOTS) * (a - F.lit(FIRST_ACCOUNT_ID)) + F.col("i")
    top = F.col("acct_balance") / 10.0
    cents = F.floor((F.lit(MIN_AMOUNT) + uniform(seed, "amount", a, F.col("i")) * (top - F.lit(MIN_AMOUNT))) * 100)
    return chained.select(
        tid.cast("bigint").alias("tran_id"),
        a.alias("acct_id"),
        _pick(schemas.CODES, uniform(seed, "code", a, F.col("i"))).alias("tran_code"),
        F.timestamp_add("SECOND", -F.col("gap"), as_of_ts).alias("tran_date"),
        (cents / 100.0).alias("tran_amount"),
    )
