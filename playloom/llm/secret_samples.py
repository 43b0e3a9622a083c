"""Generate training tokens for the secret scanner's Markov chains when no hand-labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playloom.llm.rows import bounded_sample

# Words that are common in identifiers and paths, regardless of the language of the surrounding text.
PROGRAMMING_WORDS = """
    access account action add address admin api application archive array async attribute auth background backup base
    batch blog buffer build button cache callback change check child class client close code column com command common
    component config connection container content context control convert copy count create current custom data
    database date default delete description directory display document download element email enable error event
    example exception execute export factory field file filter find first format function get global group handler
    header html image import index info initialize input instance interface internal item java json key label layout
    length library limit line link list load local login main manager max message method model module name network
    next node number object option org output package page parameter parse password path position private process
    product project property provider public query queue read record remove request resource response result search
    secret select server service session set settings size source start state status storage stream string system
    table task template test text thread timeout token type update user util validate value version view window write
""".split()

_WORDS_PER_DOCUMENT = 60


def generate_labelled_tokens(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate (`token`, `is_random`) rows: random keys in common alphabets and identifiers in common naming styles.

    Half of the identifiers use programming words. The other half use plain words sampled from at most
    `max_documents` documents, so that long words in the corpus's languages are not classified as random.
    """
    ids = docs.sparkSession.range(
        0, max_documents * _WORDS_PER_DOCUMENT // 3, numPartitions=1
    )
    keys = ids.select(
        _random_key(F.col("id")).alias("token"), F.lit(True).alias("is_random")
    )

    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    synthetic = ids.select(
        F.array(
            *[_pick_element(vocabulary, F.xxhash64("id", F.lit(n))) for n in range(3)]
        ).alias("words")
    )
    triples = synthetic.unionByName(_sample_word_triples(docs, max_documents))
    return keys.unionByName(
        triples.select(
            _build_identifier(F.col("words")).alias("token"),
            F.lit(False).alias("is_random"),
        )
    )


def _sample_word_triples(docs: DataFrame, max_documents: int) -> DataFrame:
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/=-])[a-z]{3,}(?![\w+/=-])"), 0
    )
    doc_words = docs.select(
        "doc_id", F.slice(plain_words, 1, _WORDS_PER_DOCUMENT).alias("plain")
    )
    starts = F.sequence(F.lit(1), F.lit(_WORDS_PER_DOCUMENT), F.lit(3))
    triples = F.explode(F.transform(starts, lambda start: F.slice("plain", start, 3)))
    return (
        bounded_sample(doc_words, max_documents, ["doc_id"])
        .select(triples.alias("words"))
        .filter(F.size("words") == 3)
    )


def _random_key(seed: Column) -> Column:
    hexadecimal = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]
    return F.left(
        _pick_element(F.array(*encodings, hexadecimal, F.upper(hexadecimal)), seed),
        F.lit(32),
    )


def _build_identifier(words: Column) -> Column:
    seed = F.xxhash64(words)
    number = F.pmod(F.xxhash64(seed), F.lit(10**6)).cast("string")
    capitalised = F.transform(words, lambda word: F.initcap(word))
    padding = F.repeat(
        _pick_element(
            F.array(F.left(words[0], F.lit(1)), *map(F.lit, "xX0-_/+")),
            F.xxhash64(seed),
        ),
        5,
    )
    styles = [
        *[F.array_join(words, separator) for separator in ("", "_", "-")],
        F.upper(F.array_join(words, "_")),
        F.array_join(capitalised, ""),
        F.concat(words[0], capitalised[1], capitalised[2], F.left(number, F.lit(1))),
        F.concat_ws("/", words, number),
        F.concat_ws("-", number, F.reverse(number), words[0], padding),
    ]
    return _pick_element(F.array(*styles), seed)


def _pick_element(choices: Column, seed: Column) -> Column:
    return choices[F.pmod(seed, F.size(choices)).cast("int")]
