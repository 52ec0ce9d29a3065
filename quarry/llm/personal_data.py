"""Personal data in texts: an automaton finds anchors, small parsers expand each to a checked span.

One Aho-Corasick pass finds at-signs, plus signs, digits, address schemes and words that announce an
account. Only there does a parser look at the text around, so most of it is passed over once.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds every text is searched for, in the order in which they are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found beside them: identifiers after a word that announces them, and addresses that carry a login.
MORE_KINDS = ("account", "login_url")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACCOUNT = re.compile(r"(?:\x20?(?:no\.?|number|nr\.?|id))?\x20*[:#=]?\x20*([A-Z]{0,2}[0-9](?:[\x20-]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")
LOGIN_URL = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/\S*)?")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
ACCOUNT_WORDS = ("iban", "IBAN", "SSN", "ssn", "passport", "Passport", "account", "Account", "Konto", "compte", "cuenta")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


@cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in [("@", "@"), ("+", "+"), *((d, "digit") for d in "0123456789"), *((s, "scheme") for s in SCHEMES), *((w, "account") for w in ACCOUNT_WORDS)]:
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all personal data, by kind as listed, then start; ends are exclusive.

    Matches of a kind don't overlap: the leftmost is taken, and a candidate that fails its check (number
    of digits, check sum, parts of an address) is skipped whole.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS + MORE_KINDS}
    done = dict.fromkeys(spans, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= done["card"] and (m := DIGITS.match(text, at)):
                digits = only_digits(m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
            if at >= done["ip"]:
                if m := IP.match(text, at):
                    take("ip", at, m.end(), all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")))
                else:
                    done["ip"] = NUMBER.match(text, at).end()  # nor does an address start at its other digits
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= len(only_digits(m[0])) <= 15)
        elif anchor == "scheme":
            if at >= done["login_url"] and (m := LOGIN_URL.match(text, last + 1)):
                take("login_url", at, m.end(), True)
        elif last + 1 >= done["account"] and (m := ACCOUNT.match(text, last + 1)):
            take("account", m.start(1), m.end(1), len(only_digits(m[1])) >= 6)
    return [(kind, start, end) for kind, found in spans.items() for start, end in found]


def as_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: Column) -> Column:
    """A struct: ``n_<kind>`` for the base kinds, ``spans`` (kind, start, end in code points) and ``base_sha256``.

    Null texts are empty. The digest is that of the base kinds' spans, written ``kind:start:end``.
    """
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)

    @F.pandas_udf(f"{counts}, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = find(text or "")
            base = [s for s in found if s[0] in BASE_KINDS]
            kinds = [kind for kind, _, _ in base]
            digest = hashlib.sha256(as_text(base).encode()).hexdigest()
            rows.append((*(kinds.count(kind) for kind in BASE_KINDS), digest, as_text(found)))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    return scan(text)


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of :func:`personal_data` per row of ``docs``."""
    return docs.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")
