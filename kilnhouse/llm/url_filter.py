"""URL filtering that allows or blocks pages by explicit site rules, falling back to rules mined from labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse.llm.association_rules import matching_rules, mine_rules
from kilnhouse.llm.corpus import ascii_lower, sanitize_text
from kilnhouse.operators.relations import lookup

ALLOW, BLOCK = "allow", "block"
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(url, _URL, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(url, _URL, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct letter or digit sequences in the host, path and query, prefixed with their component name."""

    def tokenize_component(component: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.regexp_extract(url, _URL, group)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def mine_url_rules(labelled_urls: DataFrame, **thresholds: float) -> DataFrame:
    """Run `mine_rules` on rows with a `url` and an `unwanted` label. Rows with a null label are skipped."""
    label = F.when(F.col("unwanted"), BLOCK).otherwise(ALLOW)
    examples = labelled_urls.filter(F.isnotnull("unwanted"))
    return mine_rules(
        examples.select(
            tokenize_url(sanitize_text("url")).alias("tokens"), label.alias("label")
        ),
        **thresholds,
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, site `rule`, `verdict`, and best `mined_rule` with its `confidence`.

    The longest matching site rule takes precedence, with ties broken by list order. If none matches, the
    highest-confidence mined rule applies, with ties going to higher support and then to blocking. Pages
    matching no rule are allowed, as are null, empty or malformed URLs, whose host and path are empty.
    URLs are not truncated. Duplicate rows and rows with null ids are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    urls = pages.select("page_id", sanitize_text("url").alias("url"))
    tokenized_urls = (
        urls.select("url").distinct().withColumn("tokens", tokenize_url(F.col("url")))
    )
    best_rule = F.max(F.struct("confidence", "support", "label", "antecedent"))
    mined_matches = (
        matching_rules(tokenized_urls, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )

    host, path = F.col("host"), F.col("path")
    site_matches = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    )
    return (
        lookup(urls, mined_matches, ["url"], "left")
        .withColumns(
            {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
        )
        .withColumn(
            "site",
            F.coalesce(
                *site_matches, F.lit(None).cast("struct<name string, verdict string>")
            ),
        )
        .select(
            "page_id",
            "host",
            "path",
            F.col("site.name").alias("rule"),
            F.coalesce("site.verdict", "mined.label", F.lit(ALLOW)).alias("verdict"),
            F.col("mined.antecedent").alias("mined_rule"),
            "mined.confidence",
        )
    )
