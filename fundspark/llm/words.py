"""Fast encoding of texts whose words repeat: each word is encoded once."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE

from fundspark.llm.text import held_by_worker

#: Words kept in a worker's memory, at about 150 bytes each.
KEPT_WORDS = 800_000
#: Words encoded in one call: the tokenizer returns far more than their ids, so this bounds a worker's memory.
WORDS_AT_ONCE = 10_000
#: Small letters that neither Unicode's normal form nor lower-casing changes.
PLAIN_LETTERS = re.compile("[a-z\u00DF-\u00F6\u00F8-\u00FF\u0430-\u045F]+")
#: What byte-level tokenizers write for each byte that isn't a visible sign of its own.
BYTE_SIGNS = {b: chr(256 + i) for i, b in enumerate([*range(33), *range(127, 161), 173])}


def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without its own cache of words, which is of no use where each word comes once."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = {k: v for k, v in json.loads(tokenizer_json)["model"].items() if k != "type" and v is not None}
    model["merges"] = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    tokenizer.model = BPE(**model, cache_capacity=0)
    return tokenizer


class SeparateWordEncoder:
    """Gives the same ids as ``tokenizer.encode(text, add_special_tokens=False)`` for a tokenizer that drops white space.

    No token then spans a space or a line break, so a text is the sum of what stands between them.  Most new words
    are known ones with another capital or punctuation after them: letters and punctuation are encoded apart.
    """

    PUNCTUATION = ".,;:!?$&%*#()"

    def __init__(self, tokenizer_json: str, kept: int = KEPT_WORDS // 2):
        self.tokenizer, self.kept = _tokenizer(tokenizer_json), kept
        self.tokens_of = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    @staticmethod
    def shared(tokenizer_json: str) -> SeparateWordEncoder:
        """One encoder for all tasks of a worker process."""
        return held_by_worker((SeparateWordEncoder, tokenizer_json), lambda: SeparateWordEncoder(tokenizer_json))

    def _parts_of(self, word: str) -> tuple[str, str]:
        stem = word.rstrip(self.PUNCTUATION)
        if not stem.isalpha():
            return word, ""
        # Python lower-cases a sigma by its place in the word, the tokenizer doesn't.
        return stem if "Σ" in stem else stem.lower(), word[len(stem):]

    def _letters(self, word: str) -> bytes:
        """The ids of a word of :data:`PLAIN_LETTERS`, by the model alone: the tokenizer's other steps only cost time."""
        signs = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [t.id for t in self.tokens_of(signs)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = {w: self._parts_of(w) for w in set().union(*split) - self.known.keys()}
        unseen = list({p for pair in new.values() for p in pair} - self.parts.keys())
        self.parts.update((p, self._letters(p)) for p in unseen if PLAIN_LETTERS.fullmatch(p))
        others = [p for p in unseen if p not in self.parts]
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at:at + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.parts.update(zip(some, (array("I", e.ids).tobytes() for e in found), strict=True))
        self.known.update((w, self.parts[a] + self.parts[b]) for w, (a, b) in new.items())
        coded = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for held, added in ((self.known, new), (self.parts, unseen)):
            if len(held) > self.kept:
                for word in added:
                    del held[word]
        return coded


class WordEncoder:
    """Gives the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across a single space between two words: the space begins the
    next token.  So a text is the sum of its words, and those unseen so far are encoded together, thousands
    in one call, and told apart by the tokens that begin with a space.  A text with other white space next to a space
    is encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = _tokenizer(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # its sign for a space
        self.known: dict[str, bytes | None] = {}

    @staticmethod
    def shared(tokenizer_json: str) -> WordEncoder:
        """One encoder for all tasks of a worker process."""
        return held_by_worker((WordEncoder, tokenizer_json), lambda: WordEncoder(tokenizer_json))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [t.split(" ") for t in texts]
        known = self.known
        new = list(set().union(*parts) - known.keys())
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            [found] = self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            cuts, raw = [*np.flatnonzero(self.spaced[ids]).tolist(), len(ids)], ids.tobytes()
            known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(some, cuts[:-1], cuts[1:], strict=True))
        if len(plain) < len(new):
            known.update(dict.fromkeys(set(new).difference(plain)))
        heads = self.tokenizer.encode_batch_fast([p[0] for p in parts], add_special_tokens=False)
        coded = []
        for text, part, head in zip(texts, parts, heads, strict=True):
            rest = list(map(known.__getitem__, part[1:]))
            if rest and (None in rest or not part[0] or part[0][-1].isspace()):
                head, rest = self.tokenizer.encode(text, add_special_tokens=False), []
            coded.append(np.array(head.ids, "<u4").tobytes() + b"".join(rest))
        if len(known) > KEPT_WORDS:
            for word in new:
                del known[word]
        return coded
