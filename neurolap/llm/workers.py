"""Things a Python worker process keeps between its tasks, and memory that it gives back."""

from __future__ import annotations

import ctypes
import gc
import os
import re
import sys
import types

import pyarrow as pa


def kept(name: str, make):
    """The worker's object called ``name``, made by ``make()`` on first use.

    Functions reach the workers by value, so their own module's globals do not outlast a task;
    a module object in ``sys.modules`` does. Only for caches: a new worker starts without.
    """
    home = sys.modules.setdefault("neurolap_worker_store", types.ModuleType("neurolap_worker_store"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)


def forget_kept() -> None:
    """Drop everything that ``kept`` made in this worker.

    A worker outlives the job that filled its caches. Work that needs much memory of its own calls this
    first; a later job that wants the caches makes them anew.
    """
    if vars(sys.modules.pop("neurolap_worker_store", None) or types.SimpleNamespace()):
        gc.collect()  # caches refer to the encoder they belong to, and it to them


def return_memory() -> None:
    """Give freed memory back to the system.

    Arrow and the C library keep what a fit or a dropped cache has used, more than 100 MB, for as long as the
    process lives; other processes beside it need that room.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def load_tokenizer(spec: str):
    """A tokenizer from its JSON text; work on one core, as Spark gives each task one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def tokenizer_spec(file_name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: $TOKENIZER_DIR).

    Read once on the driver and sent along with the task (1 to 2 MB), so that executors need
    no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


class Memo(dict):
    """A dict that computes missing values for texts and holds about twice ``most_bytes`` of both at most.

    An entry is taken to need 300 bytes and 6 for each character, as texts with their token ids do. Once that many bytes are new, the values before them go, but for the ones used since: words that
    keep coming back stay, and the many that occur once make room.
    """

    def __init__(self, compute, most_bytes: int):
        super().__init__()
        self.compute, self.most_bytes, self.held, self.before = compute, most_bytes, 0, {}

    def __missing__(self, key):
        if self.held >= self.most_bytes:
            self.before = dict(self)
            self.clear()
            self.held = 0
        value = self.before.pop(key, None) if self.before else None
        value = self[key] = self.compute(key) if value is None else value
        self.held += 300 + 6 * len(key)
        return value


# Byte-level vocabularies write a byte as the character of that number if it is a visible one, and the other
# bytes as the characters from 256 on, in order.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SIGNS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
_BYTES = {**{b: b for b in _VISIBLE}, **{sign: b for b, sign in _SIGNS.items()}}


def byte_signs(text: str) -> str:
    """The bytes of a text as a byte-level vocabulary writes them."""
    return text.encode("utf-8").decode("latin-1").translate(_SIGNS)


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for; one with other characters stands for itself."""
    return bytes(map(_BYTES.__getitem__, map(ord, token))) if all(ord(c) in _BYTES for c in token) else token.encode("utf-8")


# ASCII punctuation before and behind one run of letters. Without the apostrophe, which joins
# letters in contractions, and the bar, which is part of the special tokens' strings.
_PUNCTUATION = r"[!-&(-/:-@\[-`{}~]*"
_PARTS = re.compile(f"({_PUNCTUATION})([^\\W\\d_]+)({_PUNCTUATION})")


def word_parts(word: str) -> tuple[str, str, str] | None:
    """A word's punctuation before its letters, its letters and its punctuation behind, if it has
    that form. Tokenizers that split text into runs of letters and of other signs encode the
    parts one by one, and far fewer different parts occur than words."""
    if word.isalpha():
        return "", word, ""
    found = _PARTS.fullmatch(word)
    return found.groups() if found and found[2].isalpha() else None
