"""Judging web addresses: host rules first, then a weighted vocabulary.

A rule names a host and the start of a path and speaks for that host and all
its subdomains; the longest rule that fits decides. Where none fits, an
Aho-Corasick automaton finds all terms of the vocabulary in one walk over the
address. A term counts only as a word of its own, once however often it occurs:
one strict term is enough to block an address, of soft terms it takes several.

Rules and vocabulary are lists that the caller holds in memory; they travel to
the tasks with the code. Rows never leave their partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"
LIMIT = 2  # an address whose distinct terms weigh this much is blocked

# Terms of adult, gambling, pill-selling and link-spam addresses.
STRICT_TERMS = """
    porn porno pornos xxx x-rated adult-x xvideos hentai milf camgirl camgirls sexcam sexcams blowjob bdsm nsfw
    casino casinos sportsbook sportsbooks jackpots viagra cialis levitra linkfarm spamdexing warez keygen
""".split()
SOFT_TERMS = """
    adult adults sex sexy nude nudes naked erotic erotica fetish escort escorts cam cams webcam
    bet bets betting poker slots slot bingo roulette gamble gambling lottery jackpot win bonus free
    cheap discount pill pills pharmacy drugs tramadol loan loans payday replica
    ads adserver banner banners popup popups track tracker tracking click clicks spam farm torrent crack cracked
""".split()
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, 1), **dict.fromkeys(STRICT_TERMS, LIMIT)}

# The rules used unless others are given.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _by_host(rules: Mapping[str, str]) -> dict[str, list[tuple[str, str]]]:
    """Each host's rules as (path start, rule)."""
    found: dict[str, list[tuple[str, str]]] = {}
    for rule in rules:
        name, slash, rest = rule.partition("/")
        found.setdefault(name.lower(), []).append((slash + rest, rule))
    return found


def _fitting(host_name: str, url_path: str, by_host: Mapping[str, Sequence[tuple[str, str]]]) -> str | None:
    """The longest rule for the host or a domain above it whose path starts the given one."""
    fits, name = [], host_name
    while name:
        fits += [rule for start, rule in by_host.get(name, ()) if url_path.startswith(start)]
        name = name.partition(".")[2]
    return max(fits, key=lambda rule: (len(rule), rule), default=None)


def url_verdict(
    url: Column, rules: Mapping[str, str] = RULES, vocabulary: Mapping[str, int] = VOCABULARY, limit: int = LIMIT
) -> Column:
    """``struct<rule, verdict, terms>`` of an address.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``. Without a fitting
    rule (``rule`` is null) the verdict is ``block`` if the weights of the
    distinct vocabulary terms found add up to ``limit``. ``terms`` lists them in
    alphabetical order, also where a rule decides. A term counts where no letter
    stands before or after it; A to Z count as a to z, and ``%41`` as A. Null
    and empty addresses hold no terms and are allowed.
    """
    rules, vocabulary = dict(rules), {term.lower(): weight for term, weight in vocabulary.items() if term}

    @F.pandas_udf("rule string, verdict string, terms array<string>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        by_host, words = _by_host(rules), ahocorasick.Automaton()
        for term in vocabulary:
            words.add_word(term, term)
        words.make_automaton()

        def terms(address: str) -> list[str]:
            text = unquote(address).lower() if address else ""
            hits = words.iter(text) if text and vocabulary else ()
            edge = lambda i: not (0 <= i < len(text) and text[i].isalpha())
            return sorted({term for end, term in hits if edge(end + 1) and edge(end - len(term))})

        for hosts, paths, urls in batches:
            found = [terms(u) for u in urls]
            rule = [_fitting(h, p, by_host) for h, p in zip(hosts, paths, strict=True)]
            heavy = [sum(vocabulary[t] for t in some) >= limit for some in found]
            verdict = [rules[r] if r is not None else BLOCK if h else ALLOW for r, h in zip(rule, heavy, strict=True)]
            yield pd.DataFrame({"rule": rule, "verdict": verdict, "terms": found})

    return judge(host(url), path(url), url)


def drop_blocked(pages: DataFrame, url: str = "url", **settings) -> DataFrame:
    """The rows of ``pages`` whose address isn't blocked, with all their columns."""
    return pages.where(url_verdict(F.col(url), **settings)["verdict"] == ALLOW)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address, and the vocabulary terms in it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = pages.withColumn("found", url_verdict(F.col("url")))
    return judged.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "found.*")
