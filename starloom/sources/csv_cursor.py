"""Find CSV line boundaries incrementally, one chunk of bytes at a time.

Outside quotes, CRLF, LF and CR are all line terminators. The parity of the preceding quote count
determines whether a byte is inside quotes, provided every quote is in a valid position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_QUOTE, _CR, _LF = b'"\r\n'
# Bytes allowed before an opening quote or after a closing quote. An escaped quote ("") closes and reopens.
_ALLOWED_NEXT_TO_QUOTE = np.isin(np.arange(256), list(b'",\r\n'))


@dataclass
class ParserState:
    """Tracks the quote state, the number of lines read and the first line with each type of error."""

    in_quotes: bool = False
    lines: int = 0
    undecodable_line: int | None = None
    malformed_line: int | None = None

    def check(self, chunk: np.ndarray) -> None:
        """Consume an LF-terminated chunk, recording the first misplaced quote and the first invalid UTF-8 byte."""
        first_line = self.lines + 1
        quote_offsets = np.flatnonzero(chunk == _QUOTE)
        is_opening = np.arange(len(quote_offsets)) % 2 == self.in_quotes
        invalid_quotes = quote_offsets[
            ~_ALLOWED_NEXT_TO_QUOTE[
                chunk[np.where(is_opening, quote_offsets - 1, quote_offsets + 1)]
            ]
        ]
        line_ends = self._advance(chunk, quote_offsets)
        if len(invalid_quotes):
            self.malformed_line = self.malformed_line or first_line + int(
                line_ends.searchsorted(invalid_quotes[0])
            )
        try:
            str(chunk, "utf-8")
        except UnicodeDecodeError as error:
            self.undecodable_line = self.undecodable_line or first_line + int(
                line_ends.searchsorted(error.start)
            )

    def read(self, chunk: np.ndarray) -> pa.Array:
        """Consume an LF-terminated chunk and return its lines.

        The first or last line is partial if a quoted field spans that chunk boundary.
        """
        line_ends = self._advance(chunk, np.flatnonzero(chunk == _QUOTE))
        is_crlf = (chunk[line_ends] == _LF) & (chunk[line_ends - 1] == _CR)
        text = np.delete(chunk, np.concatenate([line_ends, line_ends[is_crlf] - 1]))
        offsets = np.concatenate(
            [[0], line_ends + 1 - np.cumsum(1 + is_crlf), [len(text)]], dtype=np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        return pa.Array.from_buffers(
            pa.string(), len(line_ends) + self.in_quotes, buffers
        )

    def skip(self, chunk_state: ParserState) -> None:
        """Advance past a chunk checked by another parser, which must have started in this parser's quote state."""
        for error_attr in ("undecodable_line", "malformed_line"):
            if getattr(chunk_state, error_attr) and not getattr(self, error_attr):
                setattr(self, error_attr, self.lines + getattr(chunk_state, error_attr))
        self.in_quotes, self.lines = (
            chunk_state.in_quotes,
            self.lines + chunk_state.lines,
        )

    def verdict(self) -> tuple[str, int | None]:
        """Return the end-of-file status (``read``, ``encoding`` or ``malformed``) and the first error line, if any."""
        if self.undecodable_line:
            return "encoding", min(
                self.undecodable_line, self.malformed_line or self.undecodable_line
            )
        if self.malformed_line or self.in_quotes:
            return "malformed", self.malformed_line or self.lines + 1
        return "read", None

    def _advance(self, chunk: np.ndarray, quote_offsets: np.ndarray) -> np.ndarray:
        """Update the quote state and line count, and return the offset of each line terminator's last byte."""
        line_breaks = np.flatnonzero(
            (chunk == _LF) | (chunk == _CR) & (np.roll(chunk, -1) != _LF)
        )
        line_ends = line_breaks[
            quote_offsets.searchsorted(line_breaks) % 2 == self.in_quotes
        ]
        self.in_quotes ^= len(quote_offsets) % 2 == 1
        self.lines += len(line_ends)
        return line_ends
