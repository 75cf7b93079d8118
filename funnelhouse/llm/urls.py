"""Classify URLs as allowed or blocked using rules, falling back to host link-graph scores."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, literal, translate
from funnelhouse.llm.link_graph import ITERATIONS, compute_host_scores
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# A host is blocked if its distrust is at least MIN_DISTRUST and exceeds DISTRUST_RATIO times its
# trust. Scores are scaled so that every host would score 1 under a uniform rank distribution.
MIN_DISTRUST = 0.5
DISTRUST_RATIO = 2.0

_HOST_AND_PATH_PATTERN = literal(r"://([^/?#]*)([^?#]*)")
_LINK_HOST_PATTERN = literal(
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for the `path` prefix on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path, concatenated."""
        return self.host + self.path

    def fits_host(self) -> str:
        """Return a SQL predicate matching the `host` column to this host or its subdomains."""
        return f"(host = {literal(self.host)} OR endswith(host, {literal('.' + self.host)}))"


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the `source` and `target` hosts of the absolute links in each page's `html`."""
    target_expr = f"explode(array_distinct(regexp_extract_all(html, {_LINK_HOST_PATTERN}, 1))) AS target"
    links = pages.selectExpr(f"{extract_host('url')} AS source", target_expr).filter(
        "source != ''"
    )
    return derive(links, target=_lower_ascii("target"))


def extract_host(url: str) -> str:
    """Return a SQL expression for a URL's host, with ASCII letters lowercased.

    The host runs from the first `://` to the next `/`, `?` or `#`, and is empty without `://`.
    """
    return _lower_ascii(
        f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, 1)"
    )


def classify_urls(
    pages: DataFrame,
    links: DataFrame,
    rules: Sequence[Rule],
    min_distrust: float = MIN_DISTRUST,
    distrust_ratio: float = DISTRUST_RATIO,
    iterations: int = ITERATIONS,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Classify each page's `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for every row.

    The longest matching rule applies, with ties going to the first. Unmatched pages inherit their
    host's verdict. Hosts whose root path is blocked by the rules are the blocked seeds, and other
    hosts matching an allow rule are the trusted seeds. Seeds keep their verdict, and all remaining
    hosts are classified by scores propagated over `links` (see `extract_host_links`). A URL that
    is null or has no `://` gets an empty host and path, and is allowed. Null HTML has no links,
    and long HTML is not truncated. Duplicate rows are preserved, extra columns are ignored
    regardless of name, and empty input produces empty output.

    Rules are inlined in the query plan, so keep them few. Pass allowlists and blocklists of any
    size in `listed`: each `host` and its subdomains become seeds according to `is_trusted`, unless
    a rule already seeds them. The longest matching entry applies, a host listed as both trusted
    and untrusted is blocked, and entries with nulls are ignored.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    verdict_by_rule = {rule.name: rule.verdict for rule in reversed(sorted_rules)}
    parsed_urls = pages.selectExpr(
        "page_id",
        f"{extract_host('url')} AS host",
        f"regexp_extract(coalesce(url, ''), {_HOST_AND_PATH_PATTERN}, 2) AS path",
    )
    valid_links = links.filter("source != '' AND target != ''")
    links = checkpoint(valid_links.select("source", "target").distinct())
    link_hosts = links.selectExpr("explode(array(source, target)) AS host")
    matches_allow_rule = (
        " OR ".join(rule.fits_host() for rule in rules if rule.verdict == ALLOW)
        or "false"
    )
    root_verdict = translate(_match_longest_rule(sorted_rules, "'/'"), verdict_by_rule)
    seed_verdict = case_when(
        {BLOCK: f"{root_verdict} = '{BLOCK}'", ALLOW: matches_allow_rule}
    )
    hosts = checkpoint(
        derive(
            stack([parsed_urls.select("host"), link_hosts]).distinct(),
            seed=seed_verdict,
        )
    )
    if listed is not None:
        hosts_with_verdicts = hosts.join(
            _lookup_domain_verdicts(hosts, listed), "host", "left"
        )
        hosts = checkpoint(
            hosts_with_verdicts.selectExpr("host", "coalesce(seed, verdict) AS seed")
        )

    seeds = hosts.selectExpr("host", f"seed = '{ALLOW}' AS is_trusted")
    host_count = hosts.count()
    scored_hosts = derive(
        hosts.join(compute_host_scores(links, seeds, iterations), "host", "left"),
        **{
            name: f"coalesce({name}, 0) * {host_count}"
            for name in ("trust", "distrust")
        },
    )
    is_distrusted = (
        f"distrust >= {min_distrust!r}D AND distrust > {distrust_ratio!r}D * trust"
    )
    link_verdict = case_when({BLOCK: is_distrusted}, otherwise=ALLOW)
    scored_pages = lookup(
        derive(parsed_urls, rule=_match_longest_rule(sorted_rules, "path")),
        scored_hosts,
        ["host"],
        row_id="page_id",
    )
    verdict_expr = f"coalesce({translate('rule', verdict_by_rule)}, seed, {link_verdict}) AS verdict"
    return scored_pages.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "trust", "distrust"
    )


def _lookup_domain_verdicts(hosts: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the verdict of each host's longest matching domain suffix in `listed`.

    Suffixes are only generated up to the maximum label count of any entry.
    """
    entries = listed.selectExpr(
        f"{_lower_ascii('host')} AS domain", "is_trusted"
    ).dropna()
    verdict_expr = f"IF(bool_and(is_trusted), '{ALLOW}', '{BLOCK}')"
    entries = checkpoint(
        summarise(entries.filter("domain != ''"), ["domain"], verdict=verdict_expr)
    )
    max_labels = (
        entries.selectExpr("max(regexp_count(domain, '[.]')) + 1").first()[0] or 1
    )
    depth_expr = f"explode(sequence(1, least(regexp_count(host, '[.]') + 1, {max_labels:d}))) AS depth"
    suffixes = derive(
        hosts.selectExpr("host", depth_expr),
        domain="substring_index(host, '.', -depth)",
    )
    matches = lookup(suffixes, entries, ["domain"], "inner", row_id="host")
    return summarise(matches, ["host"], verdict="max_by(verdict, depth)")


def _match_longest_rule(sorted_rules: Sequence[Rule], path: str) -> str:
    conditions = {
        r.name: f"{r.fits_host()} AND startswith({path}, {literal(r.path)})"
        for r in sorted_rules
    }
    return case_when(conditions) if conditions else "CAST(NULL AS STRING)"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
