"""Conversations as training texts of a limited number of tokens.

A conversation is cut between turns into windows. Running sums of the turns' tokens
tell where a window is full; the next one starts with the system turn and with as much
of the latest turns as the history allows, and goes on with turns that are new. Only
what assistants say in new turns is a target of training, so each such text is learned
once, however often it is shown.

Windows mark turns with control strings. The same strings inside a text are escaped by
a backslash, and stretches that look escaped get one more, which is undone exactly.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
                      ("n_tokens", pa.int64()), ("n_shown", pa.int64()),
                      ("targets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                      ("n_windows", pa.int64())])


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _render_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _render(role: str, text: str) -> str:
    return f"{START}{_render_role(role)}\n{escape(text)}{END}"


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@cache
def _tokenizer(file: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(file)


@dataclass
class _Turn:
    text: str
    target: tuple[int, int] | None
    upto: int  # tokens of the conversation up to and with this turn
    tokens: int


@dataclass
class _Conversation:
    """The window that is being filled, and the turns that the next one may show again."""
    budget: int
    history: int
    system: _Turn | None = None
    shown: list = field(default_factory=list)
    new: list = field(default_factory=list)
    recent: deque = field(default_factory=deque)
    total: int = 0
    used: int = 0
    windows: int = 0

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        """Takes the next turn, as it stands in a window; returns the window that was full before it."""
        self.total += tokens
        head = text.index("\n") + 1
        turn = _Turn(text, (head, len(text) - len(END)) if role == "assistant" else None, self.total, tokens)
        full = None
        if self.new and self.used + tokens > self.budget:
            full = self.close()
            self.shown = [self.system] if self.system and self.system.tokens + tokens <= self.budget else []
            room = self.budget - tokens - sum(t.tokens for t in self.shown)
            before = self.total - tokens
            self.shown += [t for t in self.recent if before - t.upto + t.tokens <= min(self.history, room)]
            self.used = sum(t.tokens for t in self.shown)
        if role == "system" and self.total == tokens and not self.windows and not self.new:
            self.system = turn
        else:
            self.recent.append(turn)
            while self.recent and self.total - self.recent[0].upto + self.recent[0].tokens > self.history:
                self.recent.popleft()
        self.new.append(turn)
        self.used += tokens
        return full

    def close(self) -> dict:
        at, targets = sum(len(t.text) for t in self.shown), []
        for turn in self.new:
            if turn.target:
                targets.append({"start": at + turn.target[0], "end": at + turn.target[1]})
            at += len(turn.text)
        self.windows += 1
        row = {"window": self.windows, "text": "".join(t.text for t in self.shown + self.new),
               "n_tokens": self.used, "n_shown": len(self.shown), "targets": targets}
        self.new = []
        return row


def _format(tokenizer: str, budget: int, history: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer)
        current, talk = None, None
        for batch in batches:
            out = []
            ids, roles, texts = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for at in range(0, len(ids), 256):
                part = [_render(r or "", t or "") for r, t in zip(roles[at:at + 256], texts[at:at + 256])]
                for i, tokens in enumerate(encode.encode_batch_fast(part, add_special_tokens=False), at):
                    if talk is None or ids[i] != current:
                        if talk:
                            out.append({"conv_id": current, **talk.close()})
                        current, talk = ids[i], _Conversation(budget, history)
                    if full := talk.add(roles[i] or "", part[i - at], len(tokens)):
                        out.append({"conv_id": current, **full})
            if out:
                yield pa.RecordBatch.from_pylist(out, _WINDOWS)
        if talk:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **talk.close()}], _WINDOWS)
    return run


def format_conversations(turns: DataFrame, tokenizer: str | None = None, budget: int = 1024,
                         history: int = 256) -> DataFrame:
    """Windows of every conversation: ``conv_id, window, text, n_tokens, n_shown, targets``.

    ``turns`` has ``conv_id, turn, role, text``. A window holds at most ``budget`` tokens, control
    strings included, as the tokenizer counts them; its
    first ``n_shown`` turns stood in an earlier one: the system turn, if the conversation
    starts with one, and up to ``history`` tokens of the latest turns. ``targets`` are the
    spans, in code points of ``text``, of what assistants say in the other turns. ``tokenizer``
    is a tokenizer file; by default ``byte_bpe_50k.json`` in the folder of ``TOKENIZER_DIR``.

    A turn is never cut: one over the budget has a window by itself. Where the system turn and the
    next new one don't fit together, the system turn isn't repeated. Null roles and texts count as empty. Turns with equal or null numbers follow in the
    order of role and text, null numbers first, and repeated rows are turns of their own. Rows
    without ``conv_id`` form one conversation. Further columns are ignored.

    The windows of a conversation come one after the other in one partition. It is read as a
    stream, so only the open window is in memory, however long the conversation is.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    order = ["conv_id", "turn", "role", "text"]
    return turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        *order).select("conv_id", "role", "text").mapInArrow(
        _format(tokenizer, budget, history),
        "conv_id long, window long, text string, n_tokens long, n_shown long, targets array<struct<start:long,end:long>>")


def read_window(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a window."""
    for turn in text.split(END)[:-1]:
        role, _, body = turn[len(START):].partition("\n")
        yield _read_role(role), unescape(body)


class _Digest:
    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, sha256(), sha256()
        self.n_turns = self.loss_chars = self.chars = self.windows = 0

    def add(self, text: str, shown: int, targets: list) -> None:
        for i, (role, body) in enumerate(read_window(text)):
            if i >= shown:
                self.turns.update(f"{role}\n{body}\n".encode())
                self.n_turns += 1
        for span in targets:
            said = unescape(text[span["start"]:span["end"]])
            self.loss.update(said.encode())
            self.loss_chars += len(said)
        self.chars += len(text)
        self.windows += 1

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
                "n_windows": self.windows}


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if digest is None or row["conv_id"] != digest.conv_id:
                if digest:
                    out.append(digest.row())
                digest = _Digest(row["conv_id"])
            digest.add(row["text"], row["n_shown"], row["targets"])
        if out:
            yield pa.RecordBatch.from_pylist(out, _DIGESTS)
    if digest:
        yield pa.RecordBatch.from_pylist([digest.row()], _DIGESTS)


def digest_windows(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their texts.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_windows``: digests of all turns (role, line feed, text, line feed each) and of all targets, in
    order. ``windows`` must be as ``format_conversations`` returns them: those of a
    conversation one after the other in one partition. Without windows there are no rows.
    """
    return windows.select("conv_id", "text", "n_shown", "targets").mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_windows long")
