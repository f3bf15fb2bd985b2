"""A URL filter that applies allow and block rules first, then a weighted term blocklist matched by Aho-Corasick."""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, regexp_extract
from pyspark.sql.pandas.types import from_arrow_type

from haulhouse.llm.cluster import broadcast
from haulhouse.llm.documents import ascii_lower, text, with_struct_fields
from haulhouse.llm.url_terms import SOFT_TERMS, STRICT_TERMS

ALLOW, BLOCK = "allow", "block"

# Rules and terms are broadcast, so cap the number of each.
MAX_ENTRIES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TERM_PATTERN = re.compile(r"[^\W\d_](.*[^\W\d_])?")

_CLASSIFICATION_TYPE = pa.struct(
    {
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class TermBlocklist:
    """Blocks URLs with any strict term, or at least `min_soft_terms` distinct soft terms reaching `min_weight`."""

    def __init__(
        self,
        strict: Iterable[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_weight: float = 1.0,
    ):
        self.strict = {term.lower() for term in strict}
        self.soft = {term.lower(): weight for term, weight in soft.items()}
        self.min_soft_terms = min_soft_terms
        self.min_weight = min_weight
        terms = self.strict | self.soft.keys()
        if len(terms) > MAX_ENTRIES or not all(map(_TERM_PATTERN.fullmatch, terms)):
            raise ValueError(
                f"There may be {MAX_ENTRIES} terms, and each must begin and end with a letter."
            )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in terms:
            self._automaton.add_word(term)
        self._automaton.make_automaton()

    def terms_in(self, url: str) -> set[str]:
        """Return the terms that appear as whole words in a URL, ignoring case and percent-encoding.

        Any non-letter is a word boundary. Concatenated terms also match if they cover an entire run of
        letters, so "freecasino" matches two terms and "sussex" matches none.
        """
        url = unquote(url).lower()
        matches = (
            [(last + 1 - size, last + 1) for last, size in self._automaton.iter(url)]
            if self._automaton
            else []
        )
        valid_starts, candidates = set(), []
        for start, end in matches:
            if start in valid_starts or not url[start - 1 : start].isalpha():
                valid_starts.add(end)
                candidates.append((start, end))
        valid_ends, terms = set(), set()
        for start, end in reversed(candidates):
            if end in valid_ends or not url[end : end + 1].isalpha():
                valid_ends.add(start)
                terms.add(url[start:end])
        return terms


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), blocklist: TermBlocklist | None = None
) -> DataFrame:
    """Classify each row's full `url`. Returns every row with the following columns added or replaced:

    host: from the first "://" to "/", "?", "#" or the end, with A-Z lowercased. path: the rest, up to "?" or "#".
    rule: the host and path of the longest matching rule, or null. Block rules take precedence in a tie.
    verdict: the matching rule's verdict, falling back to the blocklist's.
    strict_terms, soft_terms, soft_weight: the matched blocklist terms and the total weight of the soft ones.

    A URL that is null or has no "://" gets an empty host and path and is only checked against the blocklist;
    null URLs are allowed. Rows are classified independently, including duplicates. Empty input gives empty output.
    """
    if len(rules) > MAX_ENTRIES or any(
        rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules
    ):
        raise ValueError(
            f"There may be {MAX_ENTRIES} rules, and each must allow or block a host."
        )
    classifier = broadcast(
        pages.sparkSession, _UrlClassifier(rules, blocklist or TermBlocklist())
    )

    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    classifier.value,
                    urls.to_pylist(),
                    hosts.to_pylist(),
                    paths.to_pylist(),
                )
            ),
            _CLASSIFICATION_TYPE,
        )

    url = make_valid_utf8(text("url"))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return with_struct_fields(
        parsed,
        arrow_udf(classify_batch, from_arrow_type(_CLASSIFICATION_TYPE))(
            url, "host", "path"
        ),
    )


class _UrlClassifier:
    def __init__(self, rules: Sequence[Rule], blocklist: TermBlocklist):
        self.vocabulary = blocklist
        self.rules_by_host = {}
        for rule in rules:
            self.rules_by_host.setdefault(
                rule.host.encode().lower().decode(), []
            ).append(rule)
        self.most_labels = max(
            (host.count(".") + 1 for host in self.rules_by_host), default=0
        )

    def __call__(self, url: str, host: str, path: str) -> tuple:
        blocklist = self.vocabulary
        terms = blocklist.terms_in(url)
        strict = sorted(terms & blocklist.strict)
        soft = sorted(terms - blocklist.strict)
        weight = float(sum(blocklist.soft[term] for term in soft))
        if rule := self._longest_rule(host, path):
            return rule.host + rule.path, rule.verdict, strict, soft, weight
        is_blocked = strict or (
            len(soft) >= blocklist.min_soft_terms and weight >= blocklist.min_weight
        )
        return None, BLOCK if is_blocked else ALLOW, strict, soft, weight

    def _longest_rule(self, host: str, path: str) -> Rule | None:
        labels = host.rsplit(".", self.most_labels)
        domains = (".".join(labels[start:]) for start in range(len(labels)))
        matches = (
            rule
            for domain in domains
            for rule in self.rules_by_host.get(domain, ())
            if path.startswith(rule.path)
        )
        return max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK),
            default=None,
        )
