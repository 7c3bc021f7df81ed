"""Line-first cleaning: drop lines that aren't prose, then documents that lose too many.

Every line is judged on its own: does a sentence end in it, is it a menu
or a list of links, does it hold boilerplate, does it repeat an earlier line?
Lines that fail are removed, and a document is rejected when too large a share
of its words goes with them. Counts of the whole text are kept beside it.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from orderlake.llm.columns import add_columns

#: A text with fewer words, or with a larger share of repeated three-word windows, fails at once.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: The largest share of words that may stand in removed lines.
MOST_LOST = 0.3
#: Marks of a menu line, and how many of them make one.
MENU_MARKS, MENU_LEAST = "|»›•·", 3
#: The largest share of words with one of the symbols, and of words in capitals, in a line.
MOST_SYMBOLS, MOST_CAPITALS = 0.3, 0.7

#: Phrases (in lower case) of notices that sites put around their texts.
NOTICES = (
    "all rights reserved", "cookie policy", "enable javascript", "licensed under", "lorem ipsum",
    "privacy policy", "terms of service", "terms of use",
)
#: Invitations that are boilerplate only where a line begins with them; prose has these words too.
INVITATIONS = ("accept cookies", "click here", "log in", "read more", "sign up", "subscribe to")

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))  # every byte of a UTF-8 character but its first
_SENTENCE_END = re.compile(r"""[.!?…。！？:;]["'”’»)\]]*(?:\s|$)""")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_BOILERPLATE = re.compile(rf"\b(?:{'|'.join(NOTICES)})\b|^\W*(?:{'|'.join(INVITATIONS)})\b")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    count, covered = 0, 0  # covered: the first word not counted yet
    for i, window in enumerate(windows):
        if times[window] > 1:
            count += i + 3 - max(i, covered)
            covered = i + 3
    return count


def keeps_line(line: str) -> bool:
    """Whether a line with words reads as prose."""
    words = line.split()
    if not _SENTENCE_END.search(line) or _BOILERPLATE.search(line.lower()):
        return False
    if sum(map(line.count, MENU_MARKS)) >= MENU_LEAST:
        return False
    if sum(1 for w in words if _SYMBOL.search(w)) > MOST_SYMBOLS * len(words):
        return False
    return len(words) < 4 or sum(map(str.isupper, words)) <= MOST_CAPITALS * len(words)


def judge(text: bytes | None) -> tuple:
    """The counts, verdicts and cleaned text of one document, in the order of the columns."""
    text = text or b""
    words = text.split()
    repeated = repeated_words(words)
    seen: set[bytes] = set()
    kept, n_lines, n_lost = [], 0, 0
    for line in text.split(b"\n"):
        size = len(line.split())
        if not size:
            kept.append(line)
            continue
        n_lines += 1
        if line in seen or not keeps_line(line.decode()):
            n_lost += size
        else:
            kept.append(line)
        seen.add(line)
    failed = len(words) < LEAST_WORDS or repeated > MOST_REPEATED * len(words)
    return (
        len(words),
        len(text.translate(None, _SPACES + _CONTINUATION)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        n_lines - len(seen),
        repeated,
        failed,
        not failed and n_lost <= MOST_LOST * len(words),
        b"\n".join(kept).decode(),
    )


_FIELDS = StructType([
    *(StructField(n, LongType())
      for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    StructField("base_failed", BooleanType()),
    StructField("kept", BooleanType()),
    StructField("clean_text", StringType()),
])


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of every whole text, the verdict and the text without failed lines.

    New columns: ``n_words`` (words between ASCII white space), ``word_chars``
    (their characters), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive), ``kept``
    and ``clean_text``. NULL and empty texts have no words, and so fail.
    All rows and other columns are kept.
    """

    def start():
        return lambda texts: list(zip(*map(judge, texts))) if texts else [[]] * len(_FIELDS)

    return add_columns(docs, text, _FIELDS, start, binary=True)
