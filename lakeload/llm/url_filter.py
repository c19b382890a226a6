"""URL allow/block filtering with wildcard rules, all matched in a single pass over each URL.

Each rule compiles to a chain of states, one bit per state, and the chains are packed into an array
of 64-bit words. Each step of the Shift-And automaton advances every rule by one byte, vectorized
over a batch of URLs.

Large rule sets are sharded by domain, the last two labels of a host. Each URL is matched against
its domain's shard and the shard of rules with no literal domain, so no match is missed.
"""

import string
import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import lengths_to_offsets
from lakeload.llm.corpus import column

Verdict = Literal["allow", "block"]

RULES_PER_SHARD = 512
# Longer URLs are matched individually so that they do not slow down the whole batch.
_LONGEST_IN_BATCH = 512
_STATE_WORDS_PER_BATCH = 2**17
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in a host or path, so it can serve as the end-of-URL sentinel.
_END_MARKER = ord("#")
_ALL_BYTES = np.arange(256)
_IN_PATH = _ALL_BYTES != _END_MARKER
_IN_HOST = (_ALL_BYTES != _END_MARKER) & (_ALL_BYTES != ord("/"))
_IS_UTF8_CONTINUATION = _ALL_BYTES >> 6 == 0b10
# Byte sets indexed by id: one per byte value, followed by the named sets below.
_BYTE_SETS = np.vstack(
    [
        np.eye(256, dtype=bool),
        _ALL_BYTES < 0,
        _ALL_BYTES >= 0,
        _IS_UTF8_CONTINUATION,
        ~_IN_HOST,
    ]
    + [
        _IN_HOST,
        _IN_HOST & ~_IS_UTF8_CONTINUATION,
        _IN_PATH,
        _IN_PATH & ~_IS_UTF8_CONTINUATION,
    ]
)
_NONE, _ANY, _FOLLOWING, _HOST_END, _HOST, _HOST_LEAD, _PATH, _PATH_LEAD = range(
    256, 264
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches ``host`` and its subdomains, for any path that starts with ``path``.

    In both patterns, ``*`` matches any sequence of characters and ``?`` matches exactly one. Host
    wildcards never match into the path. A rule applies only if none of higher ``priority`` matches.
    """

    verdict: Verdict
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in ("allow", "block") or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self} must allow or block, and its path must start with a slash"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton(NamedTuple):
    """Transition (``enter``) and self-loop (``stay``) masks per byte class, plus accepting states.

    Bytes that no rule distinguishes share an equivalence class, so a typical rule needs 12 bytes
    per character.
    """

    classes: np.ndarray
    enter: np.ndarray
    stay: np.ndarray
    initial: np.ndarray
    final_states: np.ndarray


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path after the first ``://``, minus query and fragment."""
    url_or_empty = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 1)
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host, F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    default: Verdict = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to every row.

    The longest matching rule of the highest priority takes precedence. Ties go to blocking rules,
    then to the rule listed first. If no rule matches, ``rule`` is null and the verdict is
    ``default``. Any number of rules is supported; their automata are broadcast to the executors.

    A URL that is null or has no ``://`` gets an empty host and path. Rows are evaluated
    independently without a shuffle, so duplicates and host skew need no special handling. Existing
    columns with these names are overwritten.
    """
    ranked_rules = sorted(
        rules, key=lambda r: (-r.priority, -len(r.name), r.verdict != "block")
    )
    outcomes = pa.array(
        [{"rule": rule.name, "verdict": rule.verdict} for rule in ranked_rules]
        + [{"verdict": default}],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )
    compiled_rules_bc = pages.sparkSession.sparkContext.broadcast(
        (_compile_shards(ranked_rules), outcomes)
    )

    @F.arrow_udf("rule string, verdict string")
    def match_urls(urls: pa.Array) -> pa.Array:
        shards, outcomes = compiled_rules_bc.value
        return outcomes.take(_find_best_rule_ranks(shards, urls.to_pylist()))

    host, path = extract_host_and_path(column(url_column))
    # Prepend a dot so that a single pattern matches both a host and its subdomains.
    outcome = match_urls(F.concat(F.lit("."), host, path).cast("binary"))
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )


def _get_host_shard(host: bytes, num_shards: int) -> int:
    """Hash the host's last two labels to a 1-based shard id."""
    return zlib.crc32(b".".join(host.rsplit(b".", 2)[-2:])) % num_shards + 1


def _compile_shards(ranked_rules: Sequence[UrlRule]) -> list[tuple[tuple, np.ndarray]]:
    """Return each shard's automaton and rule ranks, with a trailing sentinel rank for no match.

    Shard 0 holds the rules with no literal domain, or all rules if the list is too short to shard.
    """
    num_domain_shards = len(ranked_rules) // RULES_PER_SHARD
    ranks_by_shard = [[] for _ in range(num_domain_shards + 1)]
    for rank, rule in enumerate(ranked_rules):
        domain = ".".join(rule.host.split(".")[-2:])
        is_shardable = (
            num_domain_shards and "." in domain and not {"*", "?"} & set(domain)
        )
        ranks_by_shard[
            (
                _get_host_shard(rule.host.encode().lower(), num_domain_shards)
                if is_shardable
                else 0
            )
        ].append(rank)
    return [
        (
            tuple(compile_rules([ranked_rules[rank] for rank in ranks])),
            np.array([*ranks, len(ranked_rules)]),
        )
        for ranks in ranks_by_shard
    ]


def _find_best_rule_ranks(
    shards: list[tuple[tuple, np.ndarray]], urls: Sequence[bytes]
) -> np.ndarray:
    rows_by_shard = defaultdict(list, {0: list(range(len(urls)))})
    if len(shards) > 1:
        for row, url in enumerate(urls):
            rows_by_shard[
                _get_host_shard(url.partition(b"/")[0], len(shards) - 1)
            ].append(row)
    best_ranks = np.full(len(urls), np.iinfo(np.int64).max)
    for shard_id, rows in rows_by_shard.items():
        tables, ranks = shards[shard_id]
        rule_indices = find_first_matching_rule(
            Automaton(*tables), [urls[row] for row in rows]
        )
        best_ranks[rows] = np.minimum(best_ranks[rows], ranks[rule_indices])
    return best_ranks


def compile_rules(rules: Sequence[UrlRule]) -> Automaton:
    """Pack the rules' state chains into bitmasks. No transition enters a chain's first state."""
    chains = [_build_state_chain(rule) for rule in rules]
    lengths = np.array([len(chain) // 2 for chain in chains], np.int64)
    states = np.full(((lengths.sum() // 64 + 1) * 64, 2), _NONE)
    states.ravel()[: 2 * lengths.sum()] = [
        set_id for chain in chains for set_id in chain
    ]

    def pack_bits(bits: np.ndarray) -> np.ndarray:
        return np.packbits(bits, bitorder="little").view(np.uint64)

    used_sets = _BYTE_SETS[np.unique(states)]
    _, representatives, classes = np.unique(
        used_sets, return_index=True, return_inverse=True, axis=1
    )
    enter, stay = (
        np.array([pack_bits(_BYTE_SETS[set_ids, byte]) for byte in representatives])
        for set_ids in states.T
    )
    initial = pack_bits(np.bincount(lengths_to_offsets(lengths), minlength=len(states)))
    return Automaton(
        classes.ravel().astype(np.uint8), enter, stay, initial, np.cumsum(lengths) - 1
    )


def _build_state_chain(rule: UrlRule) -> list[int]:
    """Return a flat list of byte set ids, two per state: its entry transition and its self-loop."""
    chain = [_NONE, _NONE]
    host = b"*." + rule.host.encode().lower()
    path = rule.path.encode()
    for glob, any_byte, leading_byte in (host, _HOST, _HOST_LEAD), (
        path,
        _PATH,
        _PATH_LEAD,
    ):
        for byte in glob:
            if byte == ord("*"):
                chain[-1] = any_byte
            elif byte == ord("?"):
                chain += leading_byte, _FOLLOWING
            else:
                chain += byte, _NONE
    if not rule.path:
        chain += _HOST_END, _NONE
    chain[-1] = _ANY
    return chain


def find_first_matching_rule(automaton: Automaton, urls: Sequence[bytes]) -> np.ndarray:
    """Return the index of each canonical URL's first matching rule, or the rule count if none."""
    batch_size = max(1, _STATE_WORDS_PER_BATCH // len(automaton.initial))
    rule_indices = np.zeros(len(urls), np.int64)
    word_indices = automaton.final_states // 64
    bit_offsets = (automaton.final_states % 64).astype(np.uint64)
    for start in range(0, len(urls), batch_size):
        terminated_urls = [
            url + bytes([_END_MARKER]) for url in urls[start : start + batch_size]
        ]
        states = _run_automaton(
            automaton,
            [url * (len(url) <= _LONGEST_IN_BATCH) for url in terminated_urls],
        )
        for row in np.flatnonzero(
            [len(url) > _LONGEST_IN_BATCH for url in terminated_urls]
        ):
            states[row] = _run_automaton_single(automaton, terminated_urls[row])
        matches = np.ones((len(states), len(word_indices) + 1), bool)
        matches[:, :-1] = states[:, word_indices] >> bit_offsets & 1
        rule_indices[start : start + batch_size] = matches.argmax(axis=1)
    return rule_indices


def _run_automaton(automaton: Automaton, urls: Sequence[bytes]) -> np.ndarray:
    """Return the active states after consuming each URL.

    URLs are processed in descending length order, so the unfinished ones always form a prefix.
    """
    lengths = np.array([len(url) for url in urls])
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    byte_classes = automaton.classes[np.frombuffer(b"".join(urls), np.uint8)]
    unfinished_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    states = np.tile(automaton.initial, (len(urls), 1))
    for position, count in enumerate(unfinished_counts):
        active = states[:count]
        byte_class = byte_classes[starts[:count] + position]
        shifted = active << 1
        shifted[:, 1:] |= active[:, :-1] >> 63
        states[:count] = (
            shifted & automaton.enter[byte_class] | active & automaton.stay[byte_class]
        )
    return states[np.argsort(order)]


def _run_automaton_single(automaton: Automaton, url: bytes) -> np.ndarray:
    """Return the active states after consuming one URL, using Python integers as bitsets."""
    enter, stay, (active,) = (
        [int.from_bytes(row.tobytes(), "little") for row in rows]
        for rows in (automaton.enter, automaton.stay, [automaton.initial])
    )
    for byte_class in url.translate(automaton.classes.tobytes()):
        active = active << 1 & enter[byte_class] | active & stay[byte_class]
    return np.frombuffer(active.to_bytes(automaton.initial.nbytes, "little"), np.uint64)
