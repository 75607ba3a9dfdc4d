"""URL allowlists and blocklists, matched by hash prefix like browser blocklists.

Each URL is expanded into every expression a rule could match: each host suffix combined with each
path prefix whose length occurs in the rules. The expressions are equi-joined to the rules on 32 bits
of their SHA-256 digests, and the few candidate matches are verified against the full digest. The cost
therefore does not grow with the number of rules. Only built-in SQL functions are used.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tonemill.functions.sql import literal, literals
from tonemill.llm.corpus import join_materialized, materialize
from tonemill.llm.urls import extract_host, lower_ascii, path_of
from tonemill.operators.relational import aggregate, lookup_join, project

Verdict = Literal["allow", "block"]


def hash_rules(rules: DataFrame) -> DataFrame:
    """Hash and materialize rules with ``host``, ``path`` and ``verdict`` for use by ``classify_urls``.

    A null path matches every path. Rules with no host, or with a verdict other than allow or block,
    are dropped. If a rule is listed with both verdicts, block takes precedence.
    """
    valid = rules.filter("host <> '' AND verdict IN ('allow', 'block')")
    normalized = project(
        valid, "verdict", suffix=lower_ascii("host"), prefix="nvl(path, '')"
    )
    deduplicated = aggregate(normalized, ["suffix", "prefix"], verdict="max(verdict)")
    return materialize(
        project(
            _add_digest_columns(deduplicated),
            "short_hash",
            "verdict",
            rule_digest="digest",
            rule="suffix || prefix",
            labels="size(split(suffix, '[.]'))",
            path_length="length(prefix)",
        )
    )


def classify_urls(
    df: DataFrame, hashed_rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match applies, with ties broken by the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A null URL, or one without ``://``, has an empty host and path and matches no
    rule. URLs are parsed in full regardless of length. Duplicate rows are preserved, and empty input
    gives an empty result. Other columns pass through unless their names collide with the added ones.
    """
    # Safe to collect: the number of distinct path lengths is bounded by the length of the longest rule.
    max_labels, path_lengths = aggregate(
        hashed_rules,
        labels="nvl(max(labels), 1)",
        lengths="sort_array(collect_set(path_length))",
    ).first()
    path_lengths = path_lengths or [0]

    # URLs that share this key match the same rules, so each distinct key is expanded only once.
    join_key = {
        "host_end": f"substring_index(host, '.', {-max_labels})",
        "path_start": f"left(path, {path_lengths[-1]})",
    }
    parsed = df.withColumns(
        {"host": expr(extract_host("url")), "path": expr(path_of("url"))}
    )
    suffixes = "transform(sequence(1, size(split(host_end, '[.]'))), n -> substring_index(host_end, '.', -n))"
    prefix_lengths = (
        f"filter(array({literals(path_lengths)}), n -> n <= length(path_start))"
    )
    expressions = project(
        project(
            project(parsed, **join_key).distinct(), "*", suffix=f"explode({suffixes})"
        ),
        "*",
        prefix=f"explode(transform({prefix_lengths}, n -> left(path_start, n)))",
    )
    matches = lookup_join(
        _add_digest_columns(expressions), hashed_rules, ["short_hash"], "inner"
    ).filter("digest = rule_digest")
    best_matches = aggregate(
        matches, list(join_key), best="max(struct(length(rule), labels, verdict, rule))"
    )
    classified = join_materialized(
        parsed,
        materialize(project(best_matches, *join_key, "best.rule", "best.verdict")),
        "left",
        join_key,
    )
    return classified.withColumn("verdict", expr(f"nvl(verdict, {literal(default)})"))


def _add_digest_columns(df: DataFrame) -> DataFrame:
    """Add the ``digest`` of ``suffix`` and ``prefix``, and its first 32 bits as ``short_hash``."""
    hashed = project(df, "*", digest="sha2(suffix || '#' || prefix, 256)")
    return project(hashed, "*", short_hash="bigint(conv(left(digest, 8), 16, 10))")
