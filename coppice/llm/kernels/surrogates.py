"""Generate annotated training snippets by embedding synthetic PII and hard negatives in real text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from random import Random

from coppice.llm.kernels import pii_spans
from coppice.llm.kernels.pii_spans import (
    CARD,
    CUES,
    EMAIL,
    NON_PII_CUES,
    IBAN,
    IP,
    KINDS,
    NATIONAL_ID,
    PHONE,
)

# Placeholders: # is any digit, N a digit from 2 to 9, O an octet, H a group of hex digits and W a word.
PII_TEMPLATES = {
    EMAIL: (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] net",
        "W(at)W.de",
        "W at W dot com",
        "W @ W.fr",
        "W_W[at]W[.]io",
    ),
    IP: (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:H:H:H:H:H:H:H",
        "2001:H::H",
        "fe80::H:H:H:H",
    ),
    CARD: (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    PHONE: (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "N## N## ####",
        "1-N##-N##-####",
        "+1 (N##) N##-####",
        "+N# ### #######",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "0N### ######",
    ),
    NATIONAL_ID: (
        "1##-N#-N###",
        "4##-N#-N###",
        "0N#-N#-N###",
        "N##-##-####",
        "5## N# N###",
    ),
    IBAN: (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "GB00 BARC #### #### #### ##",
        "BE00 #### #### ####",
    ),
}

# Formats that count as PII only when preceded by a cue word.
AMBIGUOUS_TEMPLATES = {
    PHONE: ("N#########", "N##-####", "N## ### ###"),
    NATIONAL_ID: ("4##N#N###",),
}

# Hard negatives: dates, times, amounts, versions, product numbers and numeric sequences.
NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "19##-20##",
    "20##-0N-2# 1#:3#:0#",
    "1#:4#:2#",
    "19## 19## 20## 20##",
    "N ### ###",
    "N## ### ###",
    "N#.###.###",
    "N.###.###.###",
    "#.#######",
    "N#.########",
    "N###.####",
    "N##-####",
    "N######",
    "N########",
    "N#########",
    "1#########",
    "1############",
    "################",
    "978-#-###-#####-#",
    "#.#.##.###.#",
    "N##.N##.9##.7##",
    "N#-#####-###",
    "N####-####",
    "N##-#######-#######",
    "## ## ## ## ## ## ## ##",
    "### ### #### ### ####",
    "# ## ### # #### ##",
    "O O O O O O",
    "XY## #### #### ####",
    "W-#########",
    "W::W",
    "a::b",
)


def generate_annotated_snippet(seed: int, words: Sequence[str]) -> dict:
    """Generate a deterministic {text, spans} snippet for ``seed``, sampling the surrounding text from ``words``."""
    rng = Random(seed)
    kind = rng.choice([*PII_TEMPLATES, PHONE, PHONE]) if rng.random() < 0.45 else None
    has_cue = rng.random() < 0.5
    templates = (
        NON_PII_TEMPLATES
        if kind is None
        else PII_TEMPLATES[kind] + AMBIGUOUS_TEMPLATES.get(kind, ()) * has_cue
    )
    generators = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: rng.choice(words).strip(".,").lower(),
    }
    value = _with_check_digits(
        kind,
        re.sub("[#NOHW]", lambda m: str(generators[m[0]]()), rng.choice(templates)),
    )
    position = rng.randrange(len(words))
    prefix = " ".join([*words[max(position - rng.randrange(8), 0) : position], ""])
    if has_cue:
        prefix += rng.choice(CUES.get(kind, NON_PII_CUES)) + rng.choice(
            (" ", ": ", " is ", " no. ", " me on ")
        )
    suffix = rng.choice((" ", ". ", ", ", "\n")) + " ".join(
        words[position : position + rng.randrange(4)]
    )
    spans = (
        []
        if kind is None
        else [
            {"kind": KINDS[kind], "start": len(prefix), "end": len(prefix) + len(value)}
        ]
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _with_check_digits(kind: int | None, value: str) -> str:
    if kind == CARD:
        candidates = (f"{value[:-1]}{digit}" for digit in range(10))
        return next(
            card
            for card in candidates
            if pii_spans.passes_luhn(re.sub(r"\D", "", card))
        )
    if kind == IBAN:
        return f"{value[:2]}{98 - pii_spans.iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value
