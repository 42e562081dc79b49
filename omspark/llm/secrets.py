"""Find secrets in text: three plain patterns, and strings that compress badly where a secret would stand.

A password or key generated at random shares nothing with the text around it.
Each candidate after a telling word is compressed by zstandard primed with the
surrounding text and with common identifiers. If it costs nearly as much as random
characters of the same number and alphabet, it is new to both and is reported.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omspark.llm.frames import slices

#: Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words after which a secret may stand on the same line, or on the next lines as their value.
TELLING = ("api", "auth", "bearer", "cookie", "credential", "key", "passphrase", "passwd", "password", "private", "pwd", "secret", "session", "signature", "token")
_TELLING = re.compile("|".join(TELLING), re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: The rest of a line whose value follows below, and lines that hold one string each.
_BELOW = re.compile(r"""[\w"'\])-]*+[ \t]*+(?:=>|[:=])[ \t]*+[|>("'\[{\\+-]*+[ \t]*+\r?\n\s*+""")
_VALUES = re.compile(r"""(?:[ \t]*+(?:-[ ])?["']?[A-Za-z0-9+/_=.-]++["']?[ \t\\,;+)\]}]*+(?:\r?\n|\Z))++""")
#: Private keys in PEM form; line ends may be written as \\n.
_PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
_BORDER = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]+)-----")
_PEM_LINES = re.compile(r"(?:\s|\\[nr])*(?:[A-Za-z0-9+/=]+(?:\s*\n\s*|(?:\\[nr])+|\Z))*")
_PEM_PART = re.compile(r"\\[nr]|[\w-]+:[^\n\\]*|([A-Za-z0-9+/=]+)")

#: The commonest pairs of letters in European languages; words are full of them, random letters are not.
_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic "
    "ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un "
    "lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev "
    "ue ei qu ke ok ey ss au".split()
)

#: Identifiers that stand in code where secrets do, without being any.
IDENTIFIERS = (
    "access_token_expires_in refresh_token_endpoint authorization_code client_credentials client_secret_basic "
    "getAuthenticationToken setSessionAttribute privateKeyAlgorithm publicKeyFingerprint application/json "
    "configuration environment production development database_connection_string username password_hash "
    "createSecretKeySpec verifySignature base64EncodedString x-www-form-urlencoded Content-Type utf-8 sha256 "
    "AWS_SECRET_ACCESS_KEY AWS_ACCESS_KEY_ID GITHUB_TOKEN API_KEY_PLACEHOLDER your-api-key-here example changeme "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ "
)


_SYMBOLS = string.ascii_letters + string.digits + "+/_=-"


def _added(candidate: str, known: str) -> int:
    """Compressed bytes that a string adds when ``known`` is known."""
    import zstandard

    known = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    size = lambda text: len(zstandard.ZstdCompressor(level=19, dict_data=known).compress(text.encode()))
    return size(candidate) - size("")


@lru_cache(4096)
def _random_cost(length: int, symbols: int) -> float:
    """Compressed bytes per character of a random string, one at most."""
    rng = random.Random(length)
    return min(1.0, _added("".join(rng.choices(_SYMBOLS[:symbols], k=length)), IDENTIFIERS) / length)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes that a string adds when its surroundings and common identifiers are known.

    Given as a share of what a random string of the same length and alphabet adds.
    """
    length = len(candidate)
    return _added(candidate, IDENTIFIERS + around) / length / _random_cost(min(length, 4096), len(set(candidate)))


def _made_of_words(candidate: str) -> bool:
    """Whether a string without digits has the letter pairs of words."""
    letters = candidate.lower()
    pairs = [letters[k : k + 2] for k in range(len(letters) - 1) if letters[k : k + 2].isalpha()]
    return sum(p in _PAIRS for p in pairs) >= 0.4 * len(pairs)


def find_spans(text: str, least_novelty: float = 0.85) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive) of each finding in a text, counted in characters."""
    lowered = text.lower()
    spans = []
    if any(word in lowered for word in _ASSIGNED):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(word in lowered for word in TELLING):
        spans += _novel(text, spans, least_novelty)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _is_novel(text: str, start: int, end: int, least: float) -> bool:
    candidate = text[start:end]
    if not re.search("[A-Za-z]", candidate) or not re.search("[0-9]", candidate) and _made_of_words(candidate):
        return False
    return novelty(candidate, text[max(0, start - 400) : start] + text[end : end + 400]) >= least


def _pem_bodies(text: str, least: float) -> Iterator[tuple[int, int]]:
    """The lines of private keys in PEM form, the last short one included."""
    for begin in _PEM.finditer(text):
        end = text.find("-----", begin.end())
        if end < 0 or not text.startswith("-----END", end):
            end = _PEM_LINES.match(text, begin.end()).end()
        parts = [m.span(1) for m in _PEM_PART.finditer(text, begin.end(), end) if m[1]]
        body = "".join(text[a:b] for a, b in parts)
        if len(body) >= 16 and novelty(body, "") >= least:
            yield from parts


def _public_blocks(text: str) -> Iterator[tuple[int, int]]:
    """PEM blocks that hold no private key, from their BEGIN to the next END of the same name."""
    begun: dict[str, int] = {}
    for border in _BORDER.finditer(text):
        if "PRIVATE" in border[2]:
            continue
        if border[1] == "BEGIN":
            begun.setdefault(border[2], border.start())
        elif border[2] in begun:
            yield begun[border[2]], border.end()
            begun.clear()


def _contexts(text: str) -> Iterator[tuple[int, int]]:
    """Where a secret may stand: from a line's first telling word to its end, or to that of the value below it."""
    start = last = end = below = -1
    for word in _TELLING.finditer(text):
        if word.start() >= end:
            if start >= 0:
                below = _value_end(text, last, below)
                yield start, max(end, below)
            start, end = word.end(), text.find("\n", word.end())
            end = len(text) if end < 0 else end
        last = word.end()
    if start >= 0:
        yield start, max(end, _value_end(text, last, below))


def _value_end(text: str, word_end: int, known: int) -> int:
    """End of the lines that hold the value of a line's last telling word; ``known`` is that of an earlier line."""
    below = _BELOW.match(text, word_end)
    if not below or below.end() < known:
        return known
    values = _VALUES.match(text, below.end())
    return values.end() if values else known


def _novel(text: str, known: list[tuple[str, int, int]], least: float) -> Iterator[tuple[str, int, int]]:
    bodies = list(_pem_bodies(text, least)) if "PRIVATE KEY" in text else []
    known = sorted((start, end) for _, start, end in known)
    k = 0
    for start, end in bodies:
        while k < len(known) and known[k][1] <= start:
            k += 1
        if k == len(known) or known[k][0] >= end:
            yield "novel", start, end
    known = sorted(known + bodies + list(_public_blocks(text)))
    k = 0
    contexts = _contexts(text)
    begin, stop = next(contexts, (0, 0))
    for candidate in _CANDIDATE.finditer(text):
        while stop <= candidate.start():
            if not (following := next(contexts, None)):
                return
            begin, stop = following
        start, end = max(begin, candidate.start()), candidate.end()
        if end - start < 16:
            continue
        while k < len(known) and known[k][1] <= start:
            k += 1
        if (k == len(known) or known[k][0] >= end) and _is_novel(text, start, end, least):
            yield "novel", start, end


def _scan(least_novelty: float):
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [
                [dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", least_novelty)]
                for t in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, least_novelty: float = 0.85) -> DataFrame:
    """All findings in every whole text.

    Reads ``doc_id`` and ``text`` and ignores other columns. Returns per row
    ``doc_id`` and ``spans``, a list of ``kind`` (see ``KINDS``), ``start`` and
    ``end`` by position. Kinds may overlap, except that ``novel`` strings lie
    outside all others. Null text has none. The time taken grows in proportion to
    a text's length.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan(least_novelty), "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )
