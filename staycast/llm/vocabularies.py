"""Read byte-level BPE tokenizer files."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A ``.json`` tokenizer file maps visible Latin-1 bytes to themselves and all others to code points starting at U+0100.
_UNICODE_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(0x100) if byte == 0x20 or not chr(byte).isprintable()),
        0x100,
    )
)
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}


def get_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}"
        )
    return os.path.join(directory, file_name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def bytes_to_token_string(token: bytes) -> str:
    """Convert a token's bytes to the string representation used in ``.json`` tokenizer files."""
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


@dataclass(frozen=True)
class TokenizerDefinition:
    """The ``.json`` definition of a byte-level BPE tokenizer that pre-tokenizes with ``pretokens.SPLIT_PATTERN``."""

    source: str
    special_tokens: tuple[bytes, ...]

    @classmethod
    def read(cls, path: str) -> "TokenizerDefinition":
        """Load a definition. Raises ``ValueError`` for unsupported tokenizers, whose results would silently differ."""
        source = Path(path).read_text("utf-8")
        definition = json.loads(source)
        model = definition["model"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        added_tokens = definition["added_tokens"]
        unsupported_settings = [
            model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
            definition["normalizer"]
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported_settings):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(source, tuple(token["content"].encode() for token in added_tokens))

    def pair_ranks(self) -> dict[tuple[bytes, bytes], int]:
        """Return the merge rank of each mergeable symbol pair."""
        merges = json.loads(self.source)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        return {
            (_token_string_to_bytes(left), _token_string_to_bytes(right)): rank
            for rank, (left, right) in enumerate(pairs)
        }


def _token_string_to_bytes(token_string: str) -> bytes:
    return token_string.translate(_UNICODE_TO_BYTE).encode("latin-1")
