"""Allow and block lists of hosts and paths, for lists too long to compare with every URL.

A URL is turned into the few keys that a fitting rule could have: its parent domains, each with the
beginnings of its path. A blocked Bloom filter of the listed keys discards nearly all of them before
any shuffle, and an exact join removes the false positives. Everything is built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
    xxhash64,
)

from daybook.llm.bloom import BlockedBloomFilter
from daybook.llm.corpus import let
from daybook.operators.joins import MAX_BROADCAST_ROWS
from daybook.storage import checkpoint

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Per row of `pages`: `page_id`, `url`, `host`, `path`, the fitting `rule` and the `verdict`.

    `rules` has `host`, `path` and `verdict` ("allow" or "block"). A rule fits its host and all
    subdomains where the URL's path starts with its own; a null or empty path means "/". The
    longest rule wins, then "block", then the greater text. Rules without host or verdict are
    ignored, and repeated ones count once.

    A URL that fits no rule as written has a null `rule`, and is tried in its canonical form:
    without user, port or final dot, with escapes decoded, "." and ".." resolved, slashes single and
    "/" for an empty path. Failing that, its verdict is `default`. A rule with escapes is listed
    decoded too. A null URL, or one without "://", has an empty host and path. Repeated rows and
    null ids are judged like any other; further columns are ignored.
    """
    listed = _build_rule_lookup(rules)
    count, depths, path_lengths = listed.select(
        F.count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    listed = listed.select("key", "verdict")

    urls = pages.select(
        "page_id",
        "url",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    written = _candidate_join_keys(col("host"), col("path"), depths, path_lengths)
    canonical = _candidate_join_keys(
        col("plain_host"), col("plain_path"), depths, path_lengths
    )
    plain = _canonical_parts(segments=max(path_lengths, default=0))
    keyed = urls.withColumns(plain).withColumn("written", written)
    # Each row also gets one null key, which carries it through whether or not anything fits.
    keys = array_union(concat(array(lit(None).cast("string")), "written"), canonical)
    probes = keyed.select(
        *urls.columns,
        size("written").alias("written_keys"),
        posexplode(keys).alias("at", "key"),
    )
    passed = (
        BlockedBloomFilter.of(listed, count)
        .probe(probes)
        .filter("at = 0 OR maybe_listed")
    )

    # No listed key is a bare number, so this spreads the carriers without matching them.
    spread_key = coalesce("key", xxhash64("page_id", "url").cast("string"))
    strategy = "broadcast" if count <= MAX_BROADCAST_ROWS else "shuffle_hash"
    hits = passed.withColumn("key", spread_key).join(
        listed.hint(strategy), "key", "left"
    )
    precedence = struct(
        expr("at <= written_keys").alias("as_written"), length("key"), "verdict", "key"
    )
    judged = hits.groupBy(*urls.columns).agg(
        F.max(when(isnotnull("verdict"), precedence)).alias("best"),
        count_if(col("at") == 0).alias("repeats"),
    )
    return judged.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        *urls.columns,
        when(col("best.as_written"), col("best.key")).alias("rule"),
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _build_rule_lookup(rules: DataFrame) -> DataFrame:
    """One row per canonical `key`, with its `verdict` and the size of its host and its path."""
    host = _ascii_lower(col("host"))
    written = regexp_replace(coalesce("path", lit("")), "^/?", "/")
    return checkpoint(
        rules.filter("host != '' AND verdict IN ('allow', 'block')")
        .select(
            "host", "verdict", explode(array(written, _unescape(written))).alias("path")
        )
        .groupBy(
            concat(host, "path").alias("key"),
            size(split(host, r"\.")).alias("depth"),
            length("path").alias("path_length"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _candidate_join_keys(
    host: Column, path: Column, depths: list[int], path_lengths: list[int]
) -> Column:
    """A URL's parent domains with the beginnings of its path, in the sizes that rules have."""

    def with_paths(depth: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -depth)
        fitting = F.filter(
            lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
        )
        return transform(fitting, lambda n: concat(domain, substring(path, 1, n)))

    return array_distinct(
        flatten(transform(lit(depths).cast("array<int>"), with_paths))
    )


def _canonical_parts(segments: int) -> dict[str, Column]:
    """The canonical host, and the first `segments` of the canonical path; no rule has more."""
    is_plain = ~col("path").rlike(r"\A\z|%|/[./]")
    resolved = let(_unescape(col("path")), lambda path: _resolve(path, segments))
    return {
        "plain_host": regexp_replace(
            substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
        ),
        "plain_path": when(is_plain, col("path")).otherwise(resolved),
    }


def _unescape(path: Column) -> Column:
    """Decode the escapes. Unlike in a form, a plus or a stray percent sign stands for itself."""
    guarded = regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(guarded, lit("+"), lit("%2B")))


def _resolve(path: Column, segments: int) -> Column:
    """Walk a path. Holding only the first `segments` of the way keeps that linear in its length."""

    def step(way: Column, name: Column) -> Column:
        change = when(name == "..", -1).when(name.isin("", "."), 0).otherwise(1)
        depth = greatest(way["depth"] + change, lit(0))
        names = concat(way["names"], array(concat(lit("/"), name)))
        return struct(
            depth.alias("depth"),
            F.slice(names, 1, least(depth, lit(segments))).alias("names"),
        )

    root = struct(lit(0).alias("depth"), array().cast("array<string>").alias("names"))
    final_slash = when(path.rlike(r"(\A|/)\.{0,2}\z"), "/")
    return concat_ws("", aggregate(split(path, "/"), root, step)["names"], final_slash)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
