"""Small test corpora. All text, including the low-quality samples, is synthetic."""

import random

from pyspark.sql.functions import lit

from ranklake.sources.tables import create_small_dataframe

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "es": "el de que y la en un los".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "word",
    "Él dijo:  «¡hola!»\n\nÉl dijo:  «¡hola!»\r\n漢字 😀 é\x00\x1f",
    "it's we'll I'M 'tis 12,345.6 a.b,c .. ,x <|endoftext|>\n<|endoftext|> \n y",
    "no\xa0 break  \n wide\u3000\u3000 end\x85 é è  ",
    "a b c a b c a b\n#*$%&|<> x\n#*$%&|<> x\n \n ",
]


def prose(seed, words=200, lang="en"):
    """Generate sentences that mix stop words with random pseudo-words."""
    rng = random.Random(f"{seed} {lang}")

    def generate_word():
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(
            rng.choice("bcdfglmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    sentences = (
        " ".join(generate_word() for _ in range(min(10, words - start)))
        for start in range(0, words, 10)
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def junk(seed, words=200):
    """Generate low-quality text. The seed selects symbol-heavy prose, all caps, a keyword list or repeated words."""
    base_words = prose(seed, words).split()
    return [
        " ".join(word + "$#*"[i % 3] * 3 for i, word in enumerate(base_words)),
        "!! ".join(base_words).upper(),
        " | ".join(word for word in base_words if len(word) > 5),
        " ".join(word for word in base_words[:5] for _ in range(words // 5)),
    ][seed % 4]


def documents(spark, texts, ids=None, lang="en"):
    rows = [
        (doc_id, text, lang)
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return create_small_dataframe(spark, rows, "doc_id long, text string, lang string")


def labels(spark, label_values):
    return create_small_dataframe(
        spark, list(enumerate(label_values)), "doc_id long, label int"
    )


def with_columns(df, *names):
    """Add placeholder columns to test for name collisions with an operator's own columns."""
    return df.select("*", *(lit("theirs").alias(name) for name in names))
