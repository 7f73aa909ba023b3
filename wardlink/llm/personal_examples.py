"""Generate synthetic training data to bootstrap a personal data (PII) tagger when no labelled text is available.

Synthetic PII and hard negatives are inserted into passages from the corpus, so the tagger learns both PII formats
and similar-looking ordinary text. All values are randomly generated rather than taken from real people.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.frames import map_batches, store

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Context prefixes and value templates for each kind. `{d3}` is three digits and `{l2-5}` is two to five lowercase
# letters; `u` is uppercase, `x` is hexadecimal, `k` is alphanumeric, and `{b}` is an integer from 0 to 255.
_TEMPLATES_BY_KIND = {
    "email": (
        ("", "", "", "mail ", "e-mail: ", "write to ", "mailto:"),
        (
            "{l2-10}@{l3-9}.{l2-3}",
            "{l2-9}.{l2-9}@{l3-8}.{l3-8}.{l2-3}",
            "{l2-9}.{d1-4}@{l3-6}{d1}.{l4-8}.{l2-3}",
            "{u1}{l2-8}_{l2-6}{d2}@{l2-6}-{l2-6}.{l2-3}",
            "{u3-9}.{d2}@{u3-6}{d1}.{u4-8}.{u3}",
            "{l3-9} [at] {l3-9} [dot] {l2-3}",
            "{l3-9}.{l3-8}(at){l3-9}.{l2-3}",
        ),
    ),
    "ip": (
        ("", "", "", "host ", "IP: ", "client "),
        (
            "{b}.{b}.{b}.{b}",
            "{b}.{b}.{b}.{b}",
            "{x4}:{x3-4}:{x4}:{x1-4}:{x4}:{x4}:{x4}:{x4}",
            "{x4}:{x3}::{x4}:{x1-4}",
        ),
    ),
    "card": (
        ("", "", "", "card ", "Visa ", "card number: "),
        (
            "{d16}",
            "{d16}",
            "{d15}",
            "{d4} {d4} {d4} {d4}",
            "{d4}-{d4}-{d4}-{d4}",
            "{d4} {d6} {d5}",
        ),
    ),
    "phone": (
        ("", "", "", "call ", "Tel. ", "phone: ", "fax "),
        (
            "+{d1} ({d3}) {d3}-{d4}",
            "+{d2} {d2-3} {d4} {d4}",
            "+{d11-12}",
            "({d3}) {d3}-{d4}",
            "{d3}-{d3}-{d4}",
            "{d3}.{d3}.{d4}",
            "0{d2-4} {d6-8}",
            "0{d1} {d2} {d2} {d2} {d2}",
        ),
    ),
    "account": (
        ("", "", "SSN ", "IBAN ", "account: "),
        (
            "{d3}-{d2}-{d4}",
            "{u2}{d2} {d4} {d4} {d4} {d4} {d2}",
            "{u2}{d20}",
            "{u2}{d2} {u4} {d4} {d4} {d4} {d2}",
        ),
    ),
    "secret": (
        ('token = "', 'api_key = "', "secret: ", "password=", "Bearer ", "key='"),
        ("{x32}", "{x40}", "{x64}", "{k20-48}", "{l2-3}_{k24-36}"),
    ),
    "name": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Dr ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Mme ",
            "Sra. ",
            "my name is ",
            "Name: ",
        ),
        (
            "{u1}{l2-9}",
            "{u1}{l2-8} {u1}{l2-10}",
            "{u1}{l2-8} {u1}{l2-10}",
            "{u1}{l2-8} {u1}{l3-7}-{u1}{l3-7}",
        ),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "{d1-6}",
    "version {d1}.{d1-2}",
    "Version {d1}.{d1}.",
    "{u2} {u2}-{u2} {d1}.{d1}.",
    "v{d1}.{d1-2}.{d1-2}",
    "{d4}-{d2}-{d2}",
    "{d4}-{d2}-{d2} {d2}:{d2}:{d2}",
    "{d2}.{d2}.{d4}",
    "{d1-2}/{d1-2}/{d4}",
    "{d4}-{d4}",
    "{d1-3}-{d2-3}",
    "({d4})",
    "[{d1-2}]",
    "{d1-3},{d3},{d3}",
    "${d1-4}.{d2}",
    "{d1-2}.{d1-8}%",
    "{d1-3} {d1-3} {d1-3}",
    "www.{l3-9}.{l2-3}/{l3-8}",
    "{l3-8}_{l3-8}.{l2-3}",
    '{l3-8} = "{l3-12}"',
    "{u1}{l3-8} {u1}{l3-8} {u1}{l3-8}",
    "{u1}{l2-6}. {u1}{l3-8}",
    "{u1}{l3-8}: {u1}{l3-8}",
    "it is {u1}{l3-8}",
    "{u1-3}{d1-4}",
    "{l20-45}",
    "at {l3-8}",
)
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": string.hexdigits[:16],
    "k": string.ascii_letters + string.digits,
    "b": [str(value) for value in range(256)],
}
_PASSAGE_CHARACTERS = 200
_BLANK_FRACTION = 0.2


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Return `num_examples` materialised rows of `EXAMPLE_SCHEMA`, deterministic for a given corpus and seed.

    Passages are sampled by hash, one per distinct text. Those containing a digit or @ are excluded because they may
    hold unlabelled PII. Random filler text is used for a fixed fraction of rows and for any shortfall in passages.
    """
    offset = F.pmod(
        F.xxhash64("text", F.lit(seed)),
        F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(1)),
    )
    passages = (
        docs.select(
            F.make_valid_utf8(
                F.substring("text", offset.cast("int") + 1, _PASSAGE_CHARACTERS)
            ).alias("passage")
        )
        .filter(~F.col("passage").rlike("[0-9@]"))
        .distinct()
        .withColumn("draw", F.xxhash64("passage", F.lit(seed)))
        .orderBy("draw")
        .limit(round(num_examples * (1 - _BLANK_FRACTION)))
    )
    passages = store(passages)
    blanks = docs.sparkSession.range(num_examples - passages.count(), numPartitions=1)
    return store(
        map_batches(
            passages.union(blanks.selectExpr("''", f"xxhash64(id, {seed})")),
            _generate_example_batch,
            EXAMPLE_SCHEMA,
        )
    )


def _generate_example_batch(batch: pa.RecordBatch) -> Iterator[list]:
    rows = zip(batch["passage"].to_pylist(), batch["draw"].to_pylist())
    yield list(
        map(
            list,
            zip(
                *(
                    _generate_example(passage, random.Random(seed))
                    for passage, seed in rows
                )
            ),
        )
    )


def _generate_example(passage: str, rng: random.Random) -> tuple[str, list[tuple]]:
    """Insert a hard negative and one or two PII values into the passage, returning the text and labelled spans."""
    filler_templates = (
        "{l1-9}",
        "{l1-9}",
        "{l1-9}",
        "{l2-7},",
        "{l2-9}. {u1}{l1-7}",
        "{u1}{l2-9}",
    )
    passage = passage or _fill_template(
        " ".join(rng.choices(filler_templates, k=rng.randrange(20))), rng
    )
    parts = [(word, None, "", "") for word in passage.split(" ")]
    parts.insert(
        rng.randint(0, len(parts)),
        (_fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng), None, "", ""),
    )
    for kind in rng.choices(list(_TEMPLATES_BY_KIND), k=rng.choice((1, 1, 2))):
        prefix, template = map(rng.choice, _TEMPLATES_BY_KIND[kind])
        suffix = (prefix[-1] if prefix.endswith(("'", '"')) else "") + rng.choice(
            ("", "", "", "", ",", ".", "!!", "\n")
        )
        # Names need a suffix, or a following capitalised word would make the span boundary ambiguous.
        suffix = suffix or ("" if kind != "name" else _fill_template(" {l2-6}", rng))
        parts.insert(
            rng.randint(0, len(parts)),
            (prefix, kind, _fill_template(template, rng), suffix),
        )
    text, spans = "", []
    for before, kind, value, after in parts:
        if kind:
            spans.append((kind, len(text + before), len(text + before + value)))
        text += f"{before}{value}{after} "
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        min_length = int(match[2] or 1)
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(min_length, int(match[3] or min_length)),
            )
        )

    return re.sub(r"\{(\w)(\d*)-?(\d*)\}", expand_placeholder, template)
