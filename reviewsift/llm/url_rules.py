"""Judge URLs by host and path rules with built-in Spark functions only.

Every rule is a pattern indexed by its rarest literal token.  A URL is cut into
tokens, each token fetches the rules indexed by it, and only those run their
regular expression.  The index travels with the query as one constant, so URLs
are judged where they are read, without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsift.functions.columns import with_column_once

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETS = "array<array<struct<token: string, pattern: string, rule: string, verdict: string, weight: int>>>"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return r"^(?:[^/]*\.)?" + _escaped(self.host + self.path)

    @property
    def literals(self) -> list[str]:
        """Tokens that stand whole in every URL that the rule fits."""
        tokens = _tokens(self.name)
        return tokens[:-1] if re.search("[A-Za-z0-9]$", self.name) and self.path else tokens


@dataclass(frozen=True)
class HostWord:
    """Blocks hosts that carry ``word`` as a whole word; any :class:`UrlRule` goes first."""

    word: str
    verdict: str = "block"

    @property
    def name(self) -> str:
        return ""

    @property
    def pattern(self) -> str:
        return rf"^(?:[^/]*[.-])?{_escaped(self.word)}(?:[.-][^/]*)?(?:/|$)"

    @property
    def literals(self) -> list[str]:
        return _tokens(self.word)


#: Words in host names of sites that sell instead of tell.
HOST_WORDS = tuple(HostWord(word) for word in ("spam", "pills", "casino", "viagra", "porn", "xxx", "betting", "replica"))


def _escaped(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9/]", lambda sign: "\\" + sign[0], text)


def _tokens(text: str) -> list[str]:
    return re.findall("[A-Za-z0-9]+", text)


def rule_index(rules: list[UrlRule | HostWord]) -> Column:
    """The rules in buckets by the checksum of their rarest literal token.

    A rule without any literal token is filed under the empty token, which
    every URL has.
    """
    uses = Counter(token for rule in rules for token in set(rule.literals))
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        token = min(rule.literals, key=lambda t: (uses[t], -len(t), t), default="")
        entry = {"token": token, "pattern": rule.pattern, "rule": rule.name or None, "verdict": rule.verdict, "weight": len(rule.name)}
        buckets[zlib.crc32(token.encode()) % len(buckets)].append(entry)
    return F.from_json(F.lit(json.dumps(buckets)), _BUCKETS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://``, A-Z lower-cased, and path before ``?`` or ``#``.

    Both are empty for null and for URLs without ``://``.
    """
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    address = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(address, r"^[^/]*", 0)
    return F.translate(host, _LETTERS, _LETTERS.lower()), F.substring(address, F.length(host) + 1, F.length(address))


def judged_urls(pages: DataFrame, rules: list[UrlRule | HostWord], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add the struct column ``url_verdict``: ``host``, ``path``, ``rule``, ``verdict``.

    Of the rules that fit a URL the one with the longest host and path wins; of
    equal ones, ``block`` does.  Without a fitting :class:`UrlRule` the rule is
    null and host words decide, else ``default``.  A column that is already
    called ``url_verdict`` is replaced.
    """
    host, path = host_and_path(F.col(url_col))
    parts = with_column_once(pages, "url_verdict", F.struct(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")))
    seen = F.col("url_verdict")
    address = F.concat(seen["host"], seen["path"])
    index, size = rule_index(rules), 2 * len(rules) + 1
    tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, "[^A-Za-z0-9]+")))
    fetched = F.flatten(
        F.transform(tokens, lambda token: F.filter(F.get(index, (F.crc32(token.cast("binary")) % size).cast("int")), lambda rule: rule["token"] == token))
    )
    fitting = F.filter(fetched, lambda rule: F.regexp_like(address, rule["pattern"]))
    best = F.array_max(F.transform(fitting, lambda r: F.struct(r["weight"], r["verdict"], r["rule"])))
    return with_column_once(parts, "url_verdict", seen.withField("best", best)).withColumn(
        "url_verdict",
        F.struct(seen["host"], seen["path"], seen["best"]["rule"].alias("rule"), F.coalesce(seen["best"]["verdict"], F.lit(default)).alias("verdict")),
    )
