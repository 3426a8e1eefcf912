"""Generate a small synthetic dataset to bootstrap the PII tagger. All values are randomly generated.

Values are built from templates in which ``#`` is a digit, ``%`` a hexadecimal digit, ``^`` an integer up to 255
and ``*`` a random word. The dataset can be extended or replaced with hand-labelled rows.
"""

from __future__ import annotations

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tableferry.frames import records_to_df

EXAMPLE_COLUMNS = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Value templates for each kind of PII.
_FORMATS = {
    "email": (
        "*@*.com|*.*@*.org|*.##@*#.*.com|*_*@*.net|*##@*.*.de|*[at]*.com|*(at)*.org|*[at]*[dot]com"
        "|* [at] *.com|* (at) * (dot) org|*.* [at] * [dot] com"
    ),
    "ip": (
        "^.^.^.^|^.^.^.^|10.^.^.^|^[.]^[.]^[.]^|2001:db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%|2001:db8::%%%%:%%%%"
        "|fe80::%%%%:%%%%:%%%%:%%%%"
    ),
    "card": "4### #### #### ####|5###-####-####-####|37## ###### #####|XXXX-XXXX-XXXX-####",
    "phone": (
        "+1 (###) 555-####|+1 ### 555 ####|+1-###-555-####|+44 ## #### ####|+49 ### #######|+33 # ## ## ## ##"
        "|+###########|(###) 555-####|###-555-####|###.555.####|0## #### ####|0# ## ## ## ##"
    ),
}

# Context words that often precede each kind of PII.
_CONTEXT_CUES = {
    "email": "email|Email:|write to|contact|From:|mail",
    "ip": "IP|host|from|address|server at|client",
    "card": "card|Card:|Visa|paid with|card number",
    "phone": "call|Phone:|Tel.|fax|mobile|reach me on",
}

# Hard negatives: templates for values that only resemble PII, and the context words that often precede them.
_NON_PII_FORMATS = (
    "20##-##-##|##/##/20##|##.##.20##|##:##|##:##:##|20##-##-##T##:##:##|19##|19##-20##|(19##)|19## 19## 20##|#|##|###"
    "|(#)|(##)|[#]|#.#|#.#.#|v#.##.#|#.##|$##.##|#,###,###|# ### ###|## ## ##|###-###|#####|########|+##|+#.#|-##"
    "|978-#-###-#####-#|#############|################|A##-####|*#|*_##|#.#.####.####|3##.4##.^.9##"
    "|*=%%%%%%%%%%%%%%%%%%|%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%%|*_%%%%%%%%%%%%%%%%%%%%%%%%|*-%%%%%%%%%%%%"
    "|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|ABCD#EF##GHIJ#KLMNOP|https://*.com/*|www.*.org|*.txt|*::*|@*|*-*|AB-CD #.#"
    "|=|-|&|/|at|dot|(*)|[*]|*.*()|*(*)|*[#]|*.*.*|ABC-##|##*|#/#|A#B|*##_##"
)
_NON_PII_CONTEXT_WORDS = (
    "on|version|order|ISBN|page|price|in|at|No.|from|call|card|number"
)

_COMMON_WORDS = "the of and to a in is for on with at or from by de la der und".split()
_LETTERS = string.ascii_lowercase * 3 + "éèüößñ"
_TRAILING_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ",",
    ".",
    ",",
    ";",
    "!",
    "?",
    "!!",
]


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``(text, spans)`` rows of filler words and up to two values each, with the PII values labelled."""
    rng = Random(seed)
    return records_to_df(
        spark, (_generate_example(rng) for _ in range(rows)), EXAMPLE_COLUMNS
    )


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 2)):
        text += "".join(
            f"{_random_filler_word(rng)} " for _ in range(rng.randint(0, 3))
        )
        kind = rng.choice([*_FORMATS, None, None, None])
        if rng.random() < 0.3:
            text += (
                rng.choice(_CONTEXT_CUES.get(kind, _NON_PII_CONTEXT_WORDS).split("|"))
                + " "
            )
        value = _fill_pattern(
            rng.choice(_FORMATS.get(kind, _NON_PII_FORMATS).split("|")), rng
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value}{rng.choice(_TRAILING_PUNCTUATION)} "
    text += " ".join(_random_filler_word(rng) for _ in range(rng.randint(0, 3)))
    return {"text": text.rstrip(), "spans": spans}


def _random_word(rng: Random, letters: str = _LETTERS) -> str:
    return "".join(rng.choices(letters, k=rng.randint(1, 12)))


def _random_filler_word(rng: Random) -> str:
    word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng)
    word = rng.choices([word, word.capitalize(), word.upper(), ""], [30, 6, 2, 1])[0]
    noise = (
        rng.choice(string.punctuation) * rng.randint(1, 3)
        if not word or rng.random() < 0.1
        else ""
    )
    return word + rng.choice(_TRAILING_PUNCTUATION) + noise


def _fill_pattern(pattern: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: f"{rng.randrange(16):x}",
        "^": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "*": lambda: _random_word(rng, string.ascii_lowercase),
    }
    return "".join(
        generators[char]() if char in generators else char for char in pattern
    )
