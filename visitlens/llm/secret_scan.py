"""Secrets in texts: fixed patterns, and strings that look random.

Passwords and tokens that are assigned to a name, access keys and long hexadecimal
numbers have fixed patterns. Other secrets are told from ordinary identifiers by two
Markov models of characters, one of random strings and one of ordinary text. A string
counts as a secret if the logarithm of the ratio of its likelihoods exceeds how
unlikely a secret is to begin with.

The models learn from labelled samples: what the patterns find in the corpus is random,
the text around it is ordinary. Random strings over the usual alphabets are added as
expected counts, so that secrets of a kind that the patterns never find are known too.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.common import map_texts

#: Kinds of spans in the order in which spans of equal start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = "assign", "access", "hex", "random"
#: Ordinary strings for each random one.
ORDINARY_PER_SECRET = 1e6

_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_NUMBER = re.compile(r"[0-9a-f]{16,}")
_LEAST_ASSIGNED = 12
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

_SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
_STATES = len(_SYMBOLS) + 1
#: Number of each byte's state; 0 stands for any other byte and for the start of a string.
_STATE_OF = bytes(_SYMBOLS.find(chr(byte)) + 1 for byte in range(256))
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_")
#: Transitions that each alphabet adds to those of the secrets in the corpus.
_ADDED = 10_000.0

Span = tuple[int, int, str]


def known_secrets(text: str) -> list[Span]:
    """(start, end, kind) of what the fixed patterns find, by start and kind."""
    found = [(m.start(), m.end(), ASSIGN) for m in _ASSIGNED.finditer(text) if len(m[1]) >= _LEAST_ASSIGNED]
    found += [(m.start(), m.end(), ACCESS) for m in _ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), HEX) for m in _HEX_NUMBER.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _transitions(text: str) -> np.ndarray:
    """Number of each pair of neighbouring states, from before the first to after the last character."""
    states = np.frombuffer(f" {text} ".encode().translate(_STATE_OF), np.uint8)
    return states[:-1].astype(np.int64) * _STATES + states[1:]


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio of random to ordinary for each pair of neighbouring states."""

    ratio: np.ndarray

    def score(self, text: str) -> float:
        """Above zero if ``text`` is likelier as a random string than as an ordinary one."""
        return float(self.ratio[_transitions(text)].sum())

    def secrets(self, text: str) -> list[Span]:
        """All spans of secrets; random strings are listed where no pattern matches."""
        found = known_secrets(text)
        least = np.log(ORDINARY_PER_SECRET)
        more = [(m.start(), m.end(), RANDOM) for m in _CANDIDATE.finditer(text) if self.score(m[0]) > least]
        if more and found:
            starts = np.array([span[0] for span in found])
            latest_end = np.maximum.accumulate([span[1] for span in found])
            before = np.searchsorted(starts, [end for _, end, _ in more])  # spans that start before the string ends
            more = [span for span, n in zip(more, before) if not n or latest_end[n - 1] <= span[0]]
        return sorted(found + more, key=lambda span: (span[0], KINDS.index(span[2])))


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    table = counts.reshape(_STATES, _STATES) + 0.1
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel()


def fit(samples: DataFrame) -> SecretModel:
    """Models of a table (secret as 0 or 1, transition, times), see ``labelled_transitions``.

    Without ordinary or random samples, that model starts from even chances.
    """
    counts = np.zeros((2, _STATES * _STATES))
    for row in samples.collect():  # at most two rows for each pair of states
        counts[row.secret, row.transition] = row.times
    for alphabet in _ALPHABETS:
        states = np.array([0, *(_SYMBOLS.index(c) + 1 for c in alphabet)])
        counts[1][np.add.outer(states * _STATES, states).ravel()] += _ADDED / len(states) ** 2
    ordinary, random = map(_log_likelihoods, counts)
    return SecretModel((random - ordinary).astype(np.float64))


def labelled_transitions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each pair of neighbouring characters occurs in secrets that the patterns
    find (1) and in all other text (0): (secret, transition, times)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            for value in batch.column(0):
                text, at, ordinary = _text(value), 0, []
                for start, end, kind in known_secrets(text):
                    secret = text[start:end]
                    if kind == ASSIGN:
                        secret = _ASSIGNED.match(secret)[1]
                    totals[1] += np.bincount(_transitions(secret), minlength=_STATES * _STATES)
                    ordinary.append(text[at:start])
                    at = max(at, end)
                totals[0] += np.bincount(_transitions(" ".join([*ordinary, text[at:]])), minlength=_STATES * _STATES)
        secret, transition = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(secret.astype(np.int32)), pa.array(transition.astype(np.int32)), pa.array(totals[secret, transition])],
                                         ["secret", "transition", "times"])

    found = map_texts(docs.select(F.col(text_col).cast("binary")), count, "secret int, transition int, times long")
    return found.groupBy("secret", "transition").agg(F.sum("times").alias("times"))


def scan(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans): the secrets in every text as an array of (start, end, kind).

    Places count code points and ends are exclusive. Spans of different patterns may
    overlap. Every input row gives one row, repeated rows and ids too; null and empty
    texts have no spans, and bytes that are not valid UTF-8 count as replacement
    characters. Other input columns are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), span)) for span in model.secrets(_text(value))] for value in batch.column(1)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = map_texts(rows, find, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<start:long,end:long,kind:string>>")
    return found.withColumnRenamed("id", id_col)


def _text(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")
