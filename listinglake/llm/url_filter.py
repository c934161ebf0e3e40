"""Apply URL allow and block rules and propagate them to the aliases of matching URLs.

Redirects and canonical links identify two URLs as the same page. Their connected components form
alias classes, so a blocked page cannot reappear through a mirror or a short link. Only built-in
functions are used, the HTML is read once and never shuffled, and no step groups by host. Skewed
URLs and alias classes are salted across multiple tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.expressions import ascii_lower
from listinglake.llm.urls import resolve_link, url_host, normalize_url, url_path
from listinglake.operators.components import connected_components
from listinglake.operators.joins import SkewedKeys, join_salted
from listinglake.runtime import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"

# Match comments and scripts without capturing them, so tags inside them are ignored.
_HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_DELAY = r"""(?i)^[\s\d.]*[;,]?\s*(?:url\s*=\s*)?['"]?|['"]\z"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    ``rules`` has ``host``, ``path`` and ``action``. A rule matches URLs on its host or any
    subdomain by path prefix. The longest rule takes precedence, and ties resolve to allow.
    ``redirects`` optionally adds HTTP redirects (``source``, ``target``) to the links in the HTML.

    The result has ``page_id``, ``host``, ``path``, the directly matching ``rule`` and its action as
    ``verdict``. A page with no matching rule inherits from its aliases, crawled or not: it is
    blocked if a rule blocks one of them and no rule allows any. ``decided_by`` is then the
    lexicographically smallest such URL. All other pages are allowed. ``alias_class`` is null for
    pages without aliases.

    A null URL, or one without ``://``, has an empty host and path, has no aliases and is allowed.
    Null HTML has no links. Duplicate rows and rows with null ids are preserved. A null rule path
    matches every path; a rule with a missing host or unknown action raises ``ValueError``.
    """
    parsed_pages = materialize(
        pages.select("page_id", "url", _extract_alias_links().alias("targets"))
    )
    links = parsed_pages.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    rule_matches = materialize(
        match_rules(
            parsed_pages.select("url").union(
                links.selectExpr("stack(2, source, target)")
            ),
            rules,
        )
    )
    components = connected_components(
        links.select(
            normalize_url(links.source).alias("a"),
            normalize_url(links.target).alias("b"),
        )
    )
    node = normalize_url(F.col("url"))
    node_decisions = rule_matches.groupBy(node.alias("node")).agg(
        F.min(F.struct(F.col("action") != ALLOW, "action", "url")).alias("decision")
    )
    component_decisions = (
        components.join(node_decisions, "node", "left")
        .groupBy("component")
        .agg(F.min("decision").alias("decision"), F.count("*").alias("nodes"))
    )
    aliases = join_salted(components, component_decisions, ["component"], "nodes")
    enriched_pages = page_urls = parsed_pages.select(
        "page_id", "url", node.alias("node")
    )
    for join_key, lookup in (("url", rule_matches), ("node", aliases)):
        skewed_keys = SkewedKeys(
            page_urls.groupBy(join_key).count(), [join_key], "count"
        )
        enriched_pages = skewed_keys.join(enriched_pages, lookup, [join_key], "left")
    return enriched_pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("action", "decision.action", F.lit(ALLOW)).alias("verdict"),
        F.col("component").alias("alias_class"),
        F.when(F.col("rule").isNull(), F.col("decision.url")).alias("decided_by"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each distinct matched ``url``."""
    rules = rules.select(
        ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    is_valid = (F.col("domain") != "") & F.col("action").isin(ALLOW, BLOCK)
    rule_count, valid_count, max_depth = rules.agg(
        F.count("*"), F.count_if(is_valid), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    if valid_count < rule_count:
        raise ValueError(
            f"Every rule needs a host, and {ALLOW} or {BLOCK} as its action"
        )
    domains = [
        F.substring_index("host", ".", -depth - 1) for depth in range(max_depth or 1)
    ]
    rule = F.concat("domain", "prefix").alias("rule")
    priority = F.struct(F.length(rule), F.col("action") == ALLOW, rule, "action")
    return (
        urls.select("url", url_host(F.col("url")).alias("host"))
        .select("url", F.explode(F.array_distinct(F.array(*domains))).alias("domain"))
        .join(broadcast_if_small(rules, rule_count), "domain")
        .where(url_path(F.col("url")).startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.action")
    )


def _extract_alias_links() -> Column:
    """Extract the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            F.regexp_replace(_extract_attribute(tag, "content"), _REFRESH_DELAY, ""),
        )

    tags = F.array_remove(F.regexp_extract_all("html", F.lit(_HEAD_TAGS), 1), "")
    links = F.array_distinct(F.array_compact(F.transform(tags, extract_target)))
    return F.array_compact(
        F.transform(links, lambda link: resolve_link(F.col("url"), link))
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)[\s"']{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    unquoted = F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")
    return F.replace(F.btrim(unquoted, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&"))
