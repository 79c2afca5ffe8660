"""The matching cascade: net matching passes, duplicate flags, reversals and pairing.

Every pass is written as "aggregate the key, then semi-join the rows back":

* the aggregate runs with a partial (map-side) step, so a key that holds a large
  share of all rows is collapsed before it is shuffled;
* the join back is a hash or sort-merge equi-join that adaptive execution can split
  when one key is skewed (``spark.sql.adaptive.skewJoin.enabled``), or turn into a
  broadcast when the set of open keys is measured to be small.

A window over the key would save one exchange but would force every row of a hot key
through a single task. ``last_four`` compares null-safely in every key (null equals
null); Spark still plans ``<=>`` keys as equi-join keys.

The pair-level join is written as an inner join plus two anti joins on the same
keys instead of one full outer join: the three share their two exchanges, and unlike
a full outer join each of them can be split by skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.listed_keys import mark_listed
from tieout.session import materialize

NULL_SAFE = ("last_four",)

# Rows that agree on a pairing key are few; a key with more pairs than this points at a broken feed.
MOST_PAIRS_PER_KEY = 100_000_000

EXACT_KEY = ["business_date", "program", "last_four", "stan", "local_time", "signed_total"]
RELAXED_KEY = ["business_date", "program", "last_four", "stan"]
REVERSAL_KEY = ["business_date", "program", "last_four", "stan", "local_time"]
PAIRING_KEY = ["business_date", "last_four", "amount", "local_time"]
MERCHANT_KEY = ["business_date", "last_four", "amount", "local_time", "merchant"]


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str,
              null_safe: Sequence[str] = NULL_SAFE) -> Column:
    cond = None
    for k in keys:
        a, b = left[k], right[prefix + k]
        term = a.eqNullSafe(b) if k in null_safe else a == b
        cond = term if cond is None else cond & term
    return cond


def open_keys(network: DataFrame, ledger: DataFrame, keys: Sequence[str],
              value: str = "signed_total") -> DataFrame:
    """Keys whose network sum minus ledger sum is not zero (a missing side counts 0)."""
    both = (network.select(*keys, F.col(value).alias("_v"))
            .unionByName(ledger.select(*keys, (-F.col(value)).alias("_v"))))
    return both.groupBy(*keys).agg(F.sum("_v").alias("_net")).filter(F.col("_net") != 0)


def keep_keys(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs in ``keys_df`` (a left semi join, null-safe on last four)."""
    k = keys_df.select(*[F.col(c).alias("_k_" + c) for c in keys])
    return rows.join(k, _key_cond(rows, k, keys, "_k_"), "left_semi")


def net_match(network: DataFrame, ledger: DataFrame, keys: Sequence[str],
              value: str = "signed_total") -> tuple[DataFrame, DataFrame]:
    """Clear every key whose sides net to zero; keep all rows of the other keys.

    Returns the surviving network and ledger rows. The survivors keep the inputs'
    network sum minus ledger sum, and swapping the inputs swaps the outputs.

    Every row takes part in the sums, so they travel under a 128-bit hash of the key. Few keys
    stay open, so rows that cannot have one are dropped where they are read. Only the others are
    shuffled to meet their keys.
    """
    types = network.select(*keys).unionByName(ledger.select(*keys)).schema
    columns = [F.col(k).cast(types[k].dataType) for k in keys]
    # Hashes pass over nulls, so the second one also says where they are.
    name = {"_h1": F.xxhash64(*columns), "_h2": F.xxhash64(*[c.isNull() for c in columns], *columns)}
    ok = materialize(open_keys(network.select(F.col(value).alias("_value"), *[h.alias(c) for c, h in name.items()]),
                               ledger.select(F.col(value).alias("_value"), *[h.alias(c) for c, h in name.items()]),
                               list(name), "_value").select(*name))

    def keep(rows: DataFrame) -> DataFrame:
        known = rows.dropna(subset=[k for k in keys if k not in NULL_SAFE])  # a null matches only where keys are null-safe
        likely = mark_listed(known, name["_h1"], ok.select("_h1")).filter("_listed").drop("_listed")
        return likely.withColumns(name).join(ok, list(name), "left_semi").select(*[F.col(f"`{c}`") for c in rows.columns])

    return keep(network), keep(ledger)


def flag_and_net(network: DataFrame, ledger: DataFrame,
                 keys: Sequence[str] = RELAXED_KEY) -> tuple[DataFrame, DataFrame]:
    """Attach ``is_duplicate`` and the relaxed-key net to every row of both sides.

    A row is a duplicate when an earlier row of its side has the same relaxed key,
    with rows ordered by (file_name, line_no). One aggregate per relaxed key gives the
    net and each side's first position; one join per side brings them back.
    """
    pos = F.struct("file_name", "line_no")
    both = (network.select(*keys, F.col("signed_total").alias("_v"), pos.alias("_pos"),
                           F.lit(True).alias("_net_side"))
            .unionByName(ledger.select(*keys, (-F.col("signed_total")).alias("_v"), pos.alias("_pos"),
                                       F.lit(False).alias("_net_side"))))
    summary = both.groupBy(*keys).agg(
        F.sum("_v").alias("_k_net"),
        F.min(F.when(F.col("_net_side"), F.col("_pos"))).alias("_k_first_n"),
        F.min(F.when(~F.col("_net_side"), F.col("_pos"))).alias("_k_first_l"),
    )
    s = summary.select(*[F.col(c).alias("_k_" + c) for c in keys], "_k_net", "_k_first_n", "_k_first_l")

    def attach(rows: DataFrame, first: str) -> DataFrame:
        j = rows.join(s, _key_cond(rows, s, keys, "_k_"), "inner")
        return j.select(
            *[rows[c] for c in rows.columns],
            (F.struct(rows["file_name"], rows["line_no"]) != F.col(first)).alias("is_duplicate"),
            F.col("_k_net").alias("relaxed_net"),
        )

    return attach(network, "_k_first_n"), attach(ledger, "_k_first_l")


def eliminate_reversals(ledger: DataFrame, keys: Sequence[str] = REVERSAL_KEY) -> DataFrame:
    """Remove ledger groups whose signed totals sum to exactly zero under ``keys``."""
    sums = (ledger.groupBy(*keys).agg(F.sum("signed_total").alias("_s"))
            .filter(F.col("_s") != 0))
    return keep_keys(ledger, sums, keys)


class FanOutError(RuntimeError):
    """A key whose rows would form too many pairs."""


def check_fan_out(network: DataFrame, ledger: DataFrame, keys: Sequence[str], most: int = MOST_PAIRS_PER_KEY) -> None:
    """Raise :class:`FanOutError`, naming the worst keys, where a many-to-many join would make over ``most`` pairs for one.

    The pairs of a key are the product of two counts, so nothing has to be joined to know them.
    """
    both = (network.select(*keys, F.lit(1).alias("_n"), F.lit(0).alias("_l"))
            .unionByName(ledger.select(*keys, F.lit(0).alias("_n"), F.lit(1).alias("_l"))))
    pairs = both.groupBy(*keys).agg((F.sum("_n") * F.sum("_l")).alias("pairs")).filter(F.col("pairs") > most)
    worst = [", ".join(f"{k} {r[k]}" for k in keys) + f": {r.pairs} pairs" for r in pairs.orderBy(F.desc("pairs")).limit(3).collect()]
    if worst:
        raise FanOutError(f"more than {most} pairs for one key; " + "; ".join(worst))


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns],
                     F.lit(True).alias(prefix + "here"))


def _pair_cond(n: DataFrame, lrows: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        a, b = n["n_" + k], lrows["l_" + k]
        term = a.eqNullSafe(b) if k in NULL_SAFE else a == b
        cond = term if cond is None else cond & term
    return cond


def outer_pairs(network: DataFrame, ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair every network row with every ledger row of its key; unpartnered rows stand alone.

    Columns are the network columns prefixed ``n_`` and the ledger columns prefixed
    ``l_``, null for a missing side, with ``n_here`` / ``l_here`` as presence markers.
    Equivalent to a full outer join, written as inner + left anti + right anti.
    """
    n = prefixed(network, "n_")
    lr = prefixed(ledger, "l_")
    inner = n.join(lr, _pair_cond(n, lr, keys), "inner")
    n_only = n.join(lr, _pair_cond(n, lr, keys), "left_anti")
    l_only = lr.join(n, _pair_cond(n, lr, keys), "left_anti")
    return (inner.unionByName(n_only, allowMissingColumns=True)
            .unionByName(l_only, allowMissingColumns=True))


def classify_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``status`` and the shared key columns to the output of :func:`outer_pairs`."""
    n_here = F.coalesce(F.col("n_here"), F.lit(False))
    l_here = F.coalesce(F.col("l_here"), F.lit(False))
    status = (F.when(~l_here, F.lit("network_only"))
              .when(~n_here, F.lit("ledger_only"))
              .when(F.col("n_signed_total") != F.col("l_signed_total"), F.lit("totals_differ"))
              .otherwise(F.lit("totals_equal")))
    return pairs.withColumns({
        "status": status,
        "business_date": F.coalesce("n_business_date", "l_business_date"),
        "last_four": F.coalesce("n_last_four", "l_last_four"),
        "amount": F.coalesce("n_amount", "l_amount"),
        "local_time": F.coalesce("n_local_time", "l_local_time"),
    })


def keep_last_per_posting(ledger_rows: DataFrame) -> DataFrame:
    """One ledger row per (business_date, posting id), keeping the row of the last pair.

    Pairs are ordered by network (file_name, line_no), then ledger (file_name,
    line_no). A null posting id stands for its own source row. Written as a max over a
    struct, so the work is a partially aggregated group-by rather than a window.
    """
    pid = F.col("l_posting_id")
    dedup_key = F.struct(
        pid.alias("p"),
        F.when(pid.isNull(), F.col("l_file_name")).alias("f"),
        F.when(pid.isNull(), F.col("l_line_no")).alias("n"),
    )
    lcols = [c for c in ledger_rows.columns if c.startswith("l_")]
    order = F.struct(
        F.col("n_file_name").alias("_o1"), F.col("n_line_no").alias("_o2"),
        F.col("l_file_name").alias("_o3"), F.col("l_line_no").alias("_o4"),
        *[F.col(c) for c in lcols if c not in ("l_file_name", "l_line_no")],
        F.col("l_file_name"), F.col("l_line_no"),
    )
    last = (ledger_rows.groupBy(F.col("l_business_date").alias("_d"), dedup_key.alias("_k"))
            .agg(F.max(order).alias("_last")))
    return last.select(*[F.col("_last")[c].alias(c) for c in lcols])


def merchant_breaks(equal_pairs: DataFrame) -> DataFrame:
    """Re-match the equal-total pairs by merchant key; keep rows whose totals differ.

    The network side is each pair's network row (repeats kept); the ledger side is
    :func:`keep_last_per_posting` of the pairs' ledger rows. Sides join many-to-many
    on the merchant key (a null merchant matches nothing) and a joined row is kept
    when network total minus ledger total, a missing side counting 0, is not zero.
    """
    ncols = [c for c in equal_pairs.columns if c.startswith("n_")]
    n = equal_pairs.select(*ncols)
    lr = keep_last_per_posting(equal_pairs)
    inner = n.join(lr, _pair_cond(n, lr, MERCHANT_KEY), "inner")
    n_only = n.join(lr, _pair_cond(n, lr, MERCHANT_KEY), "left_anti")
    l_only = lr.join(n, _pair_cond(n, lr, MERCHANT_KEY), "left_anti")
    rows = (inner.unionByName(n_only, allowMissingColumns=True)
            .unionByName(l_only, allowMissingColumns=True))
    diff = F.coalesce(F.col("n_signed_total"), F.lit(0)) - F.coalesce(F.col("l_signed_total"), F.lit(0))
    return rows.filter(diff != 0).withColumns({
        "business_date": F.coalesce("n_business_date", "l_business_date"),
        "last_four": F.coalesce("n_last_four", "l_last_four"),
        "amount": F.coalesce("n_amount", "l_amount"),
        "local_time": F.coalesce("n_local_time", "l_local_time"),
    })
