"""Token ids of whole texts, with a memo of words for each Python worker."""

from __future__ import annotations

import hashlib
import struct

from tokenizers import Tokenizer

# Words in each of the memo's two generations.
_MEMO_WORDS = 250_000


class _Spelling(dict):
    """Letter -> how the tokenizer's model has it, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        found = self[code] = self.split(chr(code))[0][0]
        return found


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit numbers.

    For tokenizers that split at white space and never join a word's ids with
    those of the next, and that split letters from punctuation and lower-case
    first: words then repeat so often that most ids come from the memo.
    """

    def __init__(self, definition: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.spelling = self.tokenizer.model, _Spelling(self.tokenizer)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            found = self[word] = self.older[word]
            return found
        core = word.rstrip(".,;:!?%*$#&|")
        if core != word and core.isalpha():
            found = self[core] + self[word[len(core):]]
        else:
            # Letters alone are one piece, which the model takes without the steps before it.
            letters = word.isalpha() and (word.isascii() or _latin(word))
            ids = [t.id for t in self.model.tokenize(word.lower().translate(self.spelling))] if letters else self.tokenizer.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if len(self) > _MEMO_WORDS:
            self.older = dict(self)
            self.clear()
            self[""] = b""
        # Here Python's lower-casing is the tokenizer's own. Texts that may name a
        # special token are left as they are: those are told by their case.
        if (text.isascii() or _latin(text)) and "<|" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


_BY_DEFINITION: dict[str, WordIds] = {}


def word_ids(definition: str) -> WordIds:
    """This process's memo for a tokenizer, given its JSON definition."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _BY_DEFINITION:
        _BY_DEFINITION.clear()
        _BY_DEFINITION[key] = WordIds(definition)
    return _BY_DEFINITION[key]
