"""Chat conversations as training text with a loss mask that follows the turns.

A conversation is rendered whole, encoded once with character offsets, and the
tokens inside assistant texts are found by binary search of the turns' spans
among the offsets.  Control strings inside texts and roles are escaped, so only
the template's own marks end a turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, decoders, processors

START, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: The role whose texts are learned.
LEARNED = "assistant"

_ESCAPE = re.compile(r"<(\\*)\|")
_UNESCAPE = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Add a backslash inside every ``<|``, and to those that have backslashes there already."""
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


@dataclass
class Formatted:
    """A rendered conversation, its token ids and which of them count for the loss."""

    text: str
    ids: np.ndarray
    learned: np.ndarray


class ChatFormat:
    """Renders and encodes conversations with a tokenizer given as JSON."""

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (START, TEXT, END)])
        self._tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self._tokenizer.decoder = decoders.ByteLevel()

    def format(self, turns: list[tuple[str, str]]) -> Formatted:
        parts, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{START}{escape(role)}{TEXT}", escape(text)
            if role == LEARNED:
                spans.append((at + len(head), at + len(head) + len(body)))
            parts += [head, body, END, "\n"]
            at += len(head) + len(body) + len(END) + 1
        whole = "".join(parts)
        encoded = self._tokenizer.encode(whole, add_special_tokens=False)
        starts = np.array([a for a, _ in encoded.offsets], np.int64)
        learned = np.zeros(len(starts), bool)
        for first, last in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
            learned[first:last] = True
        return Formatted(whole, np.array(encoded.ids, np.int32), learned)

    def turns(self, formatted: Formatted) -> list[tuple[str, str]]:
        """The conversation's roles and texts, read back."""
        return [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted.text)]

    def learned_texts(self, formatted: Formatted) -> list[str]:
        """The texts under the loss mask, read back from the token ids run by run."""
        edge = np.flatnonzero(np.diff(np.r_[False, formatted.learned, False]))
        runs = [formatted.ids[a:b].tolist() for a, b in edge.reshape(-1, 2)]
        return [unescape(t) for t in self._tokenizer.decode_batch(runs, skip_special_tokens=False)]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The JSON of a tokenizer file."""
    path = path if "://" in path else f"file://{os.path.abspath(path)}"
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0]).decode("utf-8")


def _conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; equal turn numbers go by role, then text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(rows: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, text, ids, learned) for rows (conv_id, turn, role, text); null texts count as empty."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        chat = ChatFormat(shared.value)
        for batch in batches:
            done = [chat.format([(t["role"], t["text"]) for t in turns]) for turns in batch["turns"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "text": [d.text for d in done],
                "ids": [d.ids for d in done], "learned": [d.learned for d in done],
            })

    kind = rows.schema["conv_id"].dataType.simpleString()
    return _conversations(rows).mapInPandas(run, f"conv_id {kind}, text string, ids array<int>, learned array<boolean>")


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of what formatted conversations say, from their text, ids and mask alone."""
    shared = formatted.sparkSession.sparkContext.broadcast(tokenizer)

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def run(batches):
        chat = ChatFormat(shared.value)
        for batch in batches:
            rows = []
            for conv, text, ids, learned in zip(batch["conv_id"], batch["text"], batch["ids"], batch["learned"], strict=True):
                one = Formatted(text, np.asarray(ids, np.int32), np.asarray(learned, bool))
                turns, loss = chat.turns(one), "".join(chat.learned_texts(one))
                rows.append((conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
