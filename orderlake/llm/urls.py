"""Judge web addresses by a table of rules, running few regular expressions on each.

Every rule has literal tokens, such as a word of a host name. A rule is filed
under the one that is rarest among the addresses; a rule that fits several forms
of an address is filed once for each. An address is cut into tokens; these fetch
the rules filed under them by a join, and only those rules' regular expressions
run. The rules stay a table throughout, so a list may have any length: Spark
broadcasts a small one and shuffles a large one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import hot_key_lists, salted_join
from orderlake.sources.tables import stored

ALLOW, BLOCK = "allow", "block"
_TOKEN = r"[a-z0-9]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _squeezed(text: str) -> str:
    """Tokens count any run of x as one, since host words repeat it at will ("xxx")."""
    return re.sub("xx+", "x", text)


def site_rules(sites: DataFrame) -> DataFrame:
    """Rules from rows of (``site``, ``verdict``): a host with all its subdomains, and the paths that start with the given one.

    A site is written ``host/path``. Rules have a ``name``, a ``verdict``, a ``pattern`` that
    runs on host and path together, a ``rank`` and ``forms``: lists of tokens, of which a fitting
    address has at least one list whole. Of fitting rules the highest rank wins, then the longest name.
    """
    host = _lower(F.substring_index("site", "/", 1))
    path = F.regexp_replace("site", r"^[^/]*/?", "")
    # A token at the end of the path may go on in the address, so it can't be looked up.
    inner = F.regexp_extract_all(_plain(F.concat(F.lit("/"), path)), F.lit(f"(?<![a-z0-9])({_TOKEN})(?=[^a-z0-9])"))
    tokens = F.array_union(F.regexp_extract_all(_plain(host), F.lit(f"({_TOKEN})")), inner)
    literal = [F.replace(part, F.lit(r"\E"), F.lit(r"\E\\E\Q")) for part in (host, path)]
    pattern = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), literal[0], F.lit("/"), literal[1], F.lit(r"\E"))
    return sites.filter("site is not null").select(
        F.col("site").alias("name"), "verdict", pattern.alias("pattern"), F.lit(1).alias("rank"), F.array(tokens).alias("forms")
    )


def read_site_rules(spark: SparkSession, path: str) -> DataFrame:
    """Rules from a CSV file without header: a verdict (allow or block) and a site a line, such as ``block,example.com/de/``."""
    return site_rules(spark.read.schema("verdict string, site string").csv(path))


def listed_sites(spark: SparkSession, sites: dict[str, str]) -> DataFrame:
    """Rules for a few sites, given with their verdicts."""
    rows = [F.struct(F.lit(site).alias("site"), F.lit(verdict).alias("verdict")) for site, verdict in sites.items()]
    return site_rules(spark.range(1).select(F.inline(F.array(*rows))))


#: Words that name gambling, adult, spam, pill and tracking hosts, with the words they pair with.
#: Of regular expressions, these may have ``?`` after their last letter and ``+`` after an x.
HOST_WORDS = {
    "casino": "win|club|online|games?|slots?|vip",
    "bets": "free|live|best|sports?",
    "adult": "x+|cams?|video|chat|dating",
    "pills": "cheap|diet|buy|online",
    "spam": "farm|link|site",
    "track": "ads?|click|pixel",
}


def host_rule(word: str, others: str) -> tuple[str, list[str]]:
    """Pattern and tokens of hosts that name ``word`` beside one of the ``others``, as two words or written as one."""
    plain = [_squeezed(x) for o in others.replace("x+", "x").split("|") for x in ([o[:-2], o[:-1]] if o.endswith("?") else [o])]
    joined = [form for other in plain for form in (_squeezed(other + word), _squeezed(word + other))]
    return rf"^[^/]*\b(?:(?:{others})[-_.]?{word}|{word}[-_.]?(?:{others}))\b", [_squeezed(word), *joined]


def content_rules(spark: SparkSession, words: dict[str, str] = HOST_WORDS) -> DataFrame:
    """Rules that block hosts by the words in their names."""
    rows = []
    for word, others in words.items():
        pattern, tokens = host_rule(word, others)
        forms = F.array(*[F.array(F.lit(t)) for t in tokens])
        fields = {"name": F.lit(f"host:{word}"), "verdict": F.lit(BLOCK), "pattern": F.lit(pattern), "rank": F.lit(0), "forms": forms}
        rows.append(F.struct(*[value.alias(name) for name, value in fields.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def _lower(text: str | Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _plain(text: str | Column) -> Column:
    return F.regexp_replace(_lower(text), "xx+", "x")


def address_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of an address; both empty when it is null or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _lower(F.regexp_extract(url, form, 1)), F.regexp_extract(url, form, 2)


def _tokens(address: str | Column) -> Column:
    """An address's tokens, and an empty one that fetches the rules without any."""
    return F.array_union(F.regexp_extract_all(_plain(address), F.lit(f"({_TOKEN})")), F.array(F.lit("")))


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """File every form of a rule under its token that the fewest rows of ``address`` hold.

    A form without a token goes under the empty one. Returns ``token`` and the ``found`` rule.
    """
    found = F.struct("rank", F.length("name").alias("length"), "name", "verdict", "pattern").alias("found")
    forms = rules.select(found, F.explode("forms").alias("form"))
    each = forms.select("found", "form", F.explode(F.when(F.size("form") > 0, F.col("form")).otherwise(F.array(F.lit("")))).alias("token"))
    met = addresses.select(F.explode(_tokens("address")).alias("token")).join(each.select("token").distinct(), "token", "left_semi")
    counts = met.groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
    rarest = F.min(F.struct(F.coalesce("rows", F.lit(0)), "token"))["token"].alias("token")
    return each.join(counts, "token", "left").groupBy("found", "form").agg(rarest).select("token", "found").distinct()


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` are site and content rules together. ``rule`` names the site rule that fits, the longest one where several do,
    else it is null. ``verdict`` is that rule's; without one, a content rule that
    fits blocks the address, and all others are allowed. Null addresses
    are allowed. Other columns pass through; those named like an added one are replaced.
    """
    host, path = address_parts(url_column)
    parts = pages.withColumns({"host": host, "path": path}).withColumn("_address", F.concat("host", "path"))
    addresses = parts.select(F.col("_address").alias("address"))
    index = stored(rule_index(addresses, rules), "url_rules")
    fetched = addresses.select("address", F.explode(_tokens("address")).alias("token")).join(index, "token")
    fitting = fetched.filter(F.regexp_like("address", F.col("found.pattern"))).groupBy("address").agg(F.max("found").alias("_rule"))
    (hot,) = hot_key_lists(parts, ["_address"])
    judged = salted_join(parts, fitting, [("_address", "address")], "left", hot=hot)
    verdict = F.coalesce(F.col("_rule.verdict"), F.lit(ALLOW))
    return judged.withColumns({"rule": F.when(F.col("_rule.rank") == 1, F.col("_rule.name")), "verdict": verdict}).drop(
        "_address", "address", "_rule"
    )
