"""Allow or block URLs using wildcard rules, all matched at once by a bit-parallel Shift-And automaton.

Each literal byte of each rule maps to one bit in a state vector of 64-bit words. Consuming a byte shifts the state and
masks it with the bits that expect that byte. A ``*`` wildcard is a self-loop that keeps the preceding bit set. Each
input byte therefore costs a few operations per 64 bytes of rules, with no backtracking.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.batches import lengths_to_offsets, slice_by_weight
from tierforge.llm.frames import pack_columns, unpack_columns, to_utf8_bytes

ALLOW, BLOCK = "allow", "block"

_STATE_WORDS_PER_BATCH = 2**16
_MAX_RULE_BYTES = 2**20


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    ``*`` matches any sequence of bytes and ``?`` matches a single byte. Host wildcards never match into the path.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


class Automaton:
    """Matches canonical URLs against rules given in order of precedence.

    The canonical form is ``.host/path``. The path keeps its own leading slash, so the host is always terminated, even
    when the path is empty.
    """

    def __init__(self, rules: Sequence[Rule]):
        n_bits = -(-sum(len(rule.name.encode()) + 3 for rule in rules) // 64) * 64 or 64
        if n_bits > _MAX_RULE_BYTES:
            raise ValueError(
                f"One automaton holds at most {_MAX_RULE_BYTES} bytes of rules."
            )
        self._advance, self._stay = np.zeros((2, 256, n_bits // 64), np.uint64)
        self._start, self._final = np.zeros((2, n_bits // 64), np.uint64)
        self._rule_at = np.full(n_bits, -1, np.int32)

        def set_bit(masks: np.ndarray, bit: int, *rows: np.ndarray | int) -> None:
            masks[(*rows, bit // 64)] |= np.uint64(1 << bit % 64)

        all_bytes, bit = np.arange(256), -1
        for rule_index, rule in enumerate(rules):
            # No transition leads into a rule's start bit, so state cannot carry over from the previous rule.
            bit += 1
            set_bit(self._start, bit)
            host = b"*." + rule.host.encode().lower() + b"/"
            path = rule.path.encode() + b"*"
            for glob, wildcard_bytes in (
                (host, all_bytes[all_bytes != ord("/")]),
                (path, all_bytes),
            ):
                for byte in glob:
                    if byte == ord("*"):
                        set_bit(self._stay, bit, wildcard_bytes)
                    else:
                        bit += 1
                        set_bit(
                            self._advance,
                            bit,
                            wildcard_bytes if byte == ord("?") else byte,
                        )
            set_bit(self._final, bit)
            self._rule_at[bit] = rule_index

    def first_match(self, urls: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or -1 if none matches."""
        data = np.frombuffer(b"".join(urls), np.uint8)
        lengths = np.array([len(url) for url in urls])
        # Sort by descending length so that the URLs with bytes left to read are always the leading rows.
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(urls), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:n_active]
            byte = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._advance[byte] | state & self._stay[byte]

        accepted = (states & self._final)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(urls)), word_index]
        lowest_set_bit = np.bitwise_count((bits - 1) & ~bits)
        return np.where(
            bits != 0,
            self._rule_at.take(64 * word_index + lowest_set_bit, mode="clip"),
            -1,
        )


def apply_url_rules(
    df: DataFrame,
    tiers: Sequence[Sequence[Rule]],
    default: str = ALLOW,
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` and its ``tier``, and the ``verdict``.

    The first of the ``tiers`` with a matching rule takes precedence. Within a tier the longest rule wins, with ties
    broken by rule order. If no rule matches, ``rule`` and ``tier`` are null and the verdict is ``default``. URLs that
    are null or lack ``://`` get an empty host and path. Each URL is matched independently, without truncation, and no
    shuffle is needed.
    """
    ranked = [
        (tier, rule)
        for tier, rules in enumerate(tiers)
        for rule in sorted(rules, key=lambda r: -len(r.name))
    ]
    for _, rule in ranked:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or "/" in rule.host
            or rule.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{rule} needs the verdict allow or block, no slash in its host and one before its path."
            )
    automaton = Automaton([rule for _, rule in ranked])
    outcomes = pa.array(
        [(rule.name, tier, rule.verdict) for tier, rule in ranked]
        + [(None, None, default)],
        pa.struct(
            [("rule", pa.string()), ("tier", pa.int32()), ("verdict", pa.string())]
        ),
    )
    state_words = 1 + sum(len(rule.name) for _, rule in ranked) // 64

    @F.arrow_udf("rule string, tier int, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        rule_indices = np.zeros(len(urls), np.int64)
        for batch_slice in slice_by_weight(
            np.full(len(urls), state_words), _STATE_WORDS_PER_BATCH
        ):
            rule_indices[batch_slice] = automaton.first_match(
                urls[batch_slice].to_pylist()
            )
        return outcomes.take(rule_indices % len(outcomes))

    parsed_df = pack_columns(df, host=url_host(url), path=url_path(url))
    matched_df = parsed_df.withColumn(
        "outcome",
        match_rules(to_utf8_bytes(F.concat(F.lit("."), "host", F.lit("/"), "path"))),
    )
    outcome_columns = {
        name: F.col("outcome")[name] for name in ("rule", "tier", "verdict")
    }
    return unpack_columns(
        matched_df, host=F.col("host"), path=F.col("path"), **outcome_columns
    )
