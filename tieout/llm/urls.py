"""URL filtering using a broadcast trie of reversed host labels and path segments."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from tieout.llm.texts import ascii_lower
from tieout.workspace import materialize

_ACTIONS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|\.?(:\d*)?\z"
_RULES_SCHEMA = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
# Structs compare field by field, so the maximum is the longest match, with block winning ties.
_MATCH_TYPE = pa.struct(
    {"length": pa.int32(), "action": pa.string(), "rule": pa.string()}
)
_MATCH_DDL = "struct<length int, action string, rule string>"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for `evaluate_urls` from (action, host, path) tuples."""
    rows = [dict(zip(_RULES_SCHEMA.names, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _RULES_SCHEMA))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    trie_bytes: int = 16 << 20,
) -> DataFrame:
    """Add a `url_filter` struct with the `host`, `path`, matching `rule` and `verdict` for `url`.

    A rule has an `action` (`allow` or `block`), a `host` and a `path`. It matches URLs on that host
    or any subdomain by path prefix. The longest rule wins, and `block` wins ties. A URL with no
    literal match falls back to its canonical form: user info, port and trailing dot removed, and
    `/` for an empty path. That match is reported as `canonical_rule`. If neither form matches,
    `default` applies.

    A null URL, or one without `://`, has an empty host and path. Each row is evaluated
    independently, regardless of length. A rule without a path matches every path, and one without
    a host matches nothing. An existing `url_filter` column is replaced, other columns are
    preserved, and empty input gives empty output. Rule sets larger than `trie_bytes` are sharded
    into multiple tries, which are applied sequentially.
    """
    invalid_count_expr = count_if(~coalesce(col("action").isin(*_ACTIONS), lit(False)))
    rules = rules.select("action", ascii_lower(col("host")).alias("host"), "path")
    rules = rules.filter("host != ''").fillna("", ["path"])
    num_invalid, total_bytes = rules.agg(
        invalid_count_expr, F.sum(octet_length(concat("host", "path")))
    ).first()
    if num_invalid or default not in _ACTIONS:
        raise ValueError("An action must be allow or block")

    url = coalesce("url", lit(""))
    df = pages.select(
        struct("*").alias("page"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        *(lit(None).cast(_MATCH_DDL).alias(name) for name in ("literal", "canonical")),
    )
    num_shards = (total_bytes or 0) // trie_bytes + 1
    for shard_id in range(num_shards):
        shard = rules.filter(
            pmod(xxhash64("host", "path"), lit(num_shards)) == shard_id
        )
        df = _apply_trie(materialize(df) if shard_id else df, shard.distinct())

    result = struct(
        "host",
        "path",
        "literal.rule",
        coalesce("literal.action", "canonical.action", lit(default)).alias("verdict"),
        when(isnull("literal"), col("canonical.rule")).alias("canonical_rule"),
    )
    return df.select(col("page").withField("url_filter", result).alias("page")).select(
        "page.*"
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, **options) -> DataFrame:
    """Return the rows of `pages` that `evaluate_urls` allows, unchanged."""
    evaluated = evaluate_urls(
        pages.select("url", struct("*").alias("row")), rules, **options
    )
    return evaluated.filter("url_filter.verdict = 'allow'").select("row.*")


def _apply_trie(df: DataFrame, rules: DataFrame) -> DataFrame:
    trie = df.sparkSession.sparkContext.broadcast(_build_trie(rules.collect()))

    @arrow_udf(_MATCH_DDL)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_iter_matching_rules(*trie.value, *url), default=None)
                for url in urls
            ],
            _MATCH_TYPE,
        )

    def update_best_match(
        match_col: str, host: Column | str, path: Column | str
    ) -> Column:
        return greatest(match_col, find_longest_match(host, path))

    canonical_host = regexp_replace("host", _HOST_CLEANUP_PATTERN, "")
    return df.withColumns(
        {
            "literal": update_best_match("literal", "host", "path"),
            "canonical": update_best_match(
                "canonical", canonical_host, expr("IF(path = '', '/', path)")
            ),
        }
    )


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> tuple[dict, dict, list[int]]:
    """Return child nodes by (node, label or segment), rules by (node, suffix after the last slash),
    and the suffix lengths. Path segments keep their slash to avoid colliding with host labels.
    """
    children, entries = {}, {}
    for action, host, path in rules:
        *segments, suffix = path.split("/")
        node = 0
        for token in [
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = children.setdefault((node, token), len(children) + 1)
        match = (len(host + path), action, host + path)
        entries[node, suffix] = max(match, entries.get((node, suffix), match))
    return children, entries, sorted({len(suffix) for _, suffix in entries})


def _iter_matching_rules(
    children: dict, entries: dict, suffix_lengths: list[int], host: str, path: str
) -> Iterator:
    host_node, segments = 0, path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := children.get((host_node, label))) is None:
            return
        node = host_node
        for segment in segments:
            yield from filter(
                None, (entries.get((node, segment[:n])) for n in suffix_lengths)
            )
            if (node := children.get((node, f"{segment}/"))) is None:
                break
