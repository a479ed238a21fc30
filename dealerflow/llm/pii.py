"""Personal data replaced by surrogates of the same kind and format.

Entities are e-mail addresses, phone numbers, card and account numbers, national ids, IP addresses,
access tokens, and names of people whom the text names with a title.  Each part of such a name is an
entity of its own, replaced wherever it stands in that text, with or without title, other parts or a
possessive ending.  A surrogate follows from a secret key and the entity, so an
entity gets the same one everywhere (coreference); a given name gets one for each gender that titles
give it.  Digits stay digits and letters stay letters of their script, account numbers keep their country, and check
digits are right; a title's gender and the script decide which names may stand in for a name.  All entities of
the corpus are compared: where two would share a surrogate, or a surrogate is itself an
entity, another is drawn until all differ.

Only texts with entities are shuffled, once.  Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut

FRUITLESS = 40  # draws in a row that settle nothing: a format of fixed length has run out

#: Titles by gender, with the names that may follow them, by script.
TITLES = {
    "female": r"Mrs|Ms|Miss|Madam|Frau|Mme|Madame|Señora|Sra|Signora|Г-жа|Госпожа",
    "male": r"Mr|Sir|Herr|Monsieur|Señor|Sr|Signor|Г-н|Господин",
    "any": r"Dr|Prof",
}
NAMES = {
    ("female", "Latin"): ["Alice", "Clara", "Diana", "Elena", "Emma", "Irene", "Julia", "Laura", "Marta", "Nora", "Olivia", "Sofia"],
    ("male", "Latin"): ["Adam", "Albert", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("any", "Latin"): ["Alex", "Andrea", "Charlie", "Dominique", "Kim", "Robin", "Sacha", "Toni"],
    ("female", "Cyrillic"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Тамара"],
    ("male", "Cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Олег", "Павел", "Роман", "Юрий"],
    ("any", "Cyrillic"): ["Женя", "Валя", "Саша", "Слава"],
    ("female", "Greek"): ["Άννα", "Ελένη", "Ειρήνη", "Μαρία", "Σοφία"],
    ("male", "Greek"): ["Αλέξης", "Γιάννης", "Νίκος", "Πέτρος", "Σπύρος"],
    ("any", "Greek"): ["Αλεξ", "Χρυς"],
}
SYLLABLES = {"Latin": ["ba", "den", "fi", "gor", "hal", "ka", "lin", "mo", "ner", "pa", "ros", "sel", "ta", "ver", "wi", "zan"],
             "Cyrillic": ["ба", "ве", "гор", "дан", "зи", "ка", "лен", "мо", "не", "пет", "ро", "са", "тим", "фе", "хол", "ша"],
             "Greek": ["βα", "γα", "δη", "ζω", "θε", "κα", "λι", "μο", "νι", "πα", "ρο", "σα", "τα", "φι", "χα", "ψη"]}
ALPHABETS = {"Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "Greek": "αβγδεζηθικλμνξοπρστυφχψω"}

# Repetitions never give back what they matched (++), so words of any length need no stack.
_PART = r"\p{Lu}(?:\p{L}++|-(?=\p{L})|['’](?=\p{L})(?!s(?!\p{L})))++"  # without a possessive ending
#: Kinds in the order in which they are tried at each place.
KINDS = {
    "email": r"(?:\G|(?<![\p{L}\p{N}._%+-]))[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,}|(?:AKIA|ASIA)[A-Z0-9]{16}|(?:sk|pk|ghp|xoxb)[-_][A-Za-z0-9_-]{16,})(?![\p{L}\p{N}])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{N}.])(?:[0-9]{4}[ -]){3}[0-9]{4}(?!\p{N})|(?<![\p{N}.])(?:4[0-9]{12}|[0-9]{14,19})(?!\p{N})",
    "ip": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\p{N})",
    "phone": r"(?<!\p{N})(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\p{N})|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?!\p{N})",
    "national id": r"(?<![\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}-])",
}
PATTERN = "|".join(KINDS.values())
TITLED = {gender: rf"(?<=(?<!\p{{L}})(?:{titles})\.? ){_PART}(?: {_PART}){{0,2}}" for gender, titles in TITLES.items()}
_TITLE = r"(?<!\p{L})(?:" + "|".join(TITLES.values()) + r")\.? \p{Lu}"
#: Every entity holds one of these or follows it; most texts hold none and skip the costly pattern.
HINT = r"[0-9@]|[a-fA-F]{32}|AKIA|ASIA|(?:sk|pk|ghp|xoxb)[-_]|" + _TITLE


def kind_of(kind_text: Column) -> Column:
    """Kind of an entity other than a name, by its format alone."""
    out = F.lit("name")
    for kind, pattern in reversed(KINDS.items()):
        out = F.when(kind_text.rlike(f"^(?:{pattern})$"), kind).otherwise(out)
    return out


def _number(stream: Column, at: Column | int, below: int) -> Column:
    """A number under ``below`` from four hexadecimal digits of ``stream``."""
    start = (F.lit(at) if isinstance(at, int) else at) * 4 % 248 + 1
    return (F.conv(F.substring(stream, start, F.lit(4)), 16, 10).cast("int") % below).cast("int")


def _pick(stream: Column, at: Column | int, values: list[str]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), _number(stream, at, len(values)) + 1)


def _by_script(text: Column, of: Callable[[str], Column]) -> Column:
    """``of`` the script of ``text``; other scripts count as Latin."""
    return F.when(text.rlike(r"\p{IsCyrillic}"), of("Cyrillic")).when(text.rlike(r"\p{IsGreek}"), of("Greek")).otherwise(of("Latin"))


def with_card_digit(digits: Column) -> Column:
    """A card number without its last digit, completed by the check digit (Luhn)."""
    doubled = lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(F.regexp_replace(digits, "[^0-9]", "")), "(?!^)(?!$)"), lambda c, i: doubled(c.cast("int"), i))
    return F.concat(digits, ((10 - F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string"))


def with_account_digits(country: Column, number: Column) -> Column:
    """An account number with its country and check digits in front (ISO 7064, modulo 97)."""
    value = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    characters = F.split(F.concat(F.regexp_replace(number, " ", ""), country, F.lit("00")), "(?!^)(?!$)")
    rest = F.aggregate(characters, F.lit(0), lambda a, c: (a * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97)
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), number)


def random_stream(entity: Column, draw: Column, key: str) -> Column:
    """Hexadecimal digits that follow from ``key``, the entity whatever its case, and the draw."""
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), F.lower(entity), draw.cast("string")), 256)
    return F.concat(*[F.sha2(F.concat(seed, F.lit(f"\x00{i}")), 256) for i in range(4)])


def surrogate(entity: Column, kind: Column, gender: Column, draw: Column, stream: Column) -> Column:
    """The ``draw``-th surrogate of ``entity``, chosen by its ``random_stream``."""
    def character(c: Column, i: Column) -> Column:
        letters = lambda alphabet: F.substring(F.lit(alphabet), _number(stream, i, len(alphabet)) + 1, F.lit(1))
        return (
            F.when(c.rlike("[0-9]"), letters("0123456789"))
            .when(c.rlike("[a-f]") & (kind == "token"), letters("abcdef")).when(c.rlike("[A-F]") & (kind == "token"), F.upper(letters("abcdef")))
            .when(c.rlike(r"\p{Ll}"), _by_script(c, lambda script: letters(ALPHABETS[script])))
            .when(c.rlike(r"\p{Lu}"), F.upper(_by_script(c, lambda script: letters(ALPHABETS[script]))))
            .otherwise(c)
        )

    rewritten = lambda text: F.array_join(F.transform(F.split(text, "(?!^)(?!$)"), character), "")
    longer = F.when(draw > 0, F.concat(F.lit("."), F.substring(stream, F.lit(190), draw + 3))).otherwise("")  # room for short addresses
    address = F.concat(rewritten(F.substring_index(entity, "@", 1)), longer, F.lit("@"), F.lit("mail"), _number(stream, 60, 1000).cast("string"), F.lit(".example.org"))
    country = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    octets = F.concat_ws(".", *[_number(stream, i, 254) + 1 for i in range(4)])

    def name(script: str) -> Column:
        # Each draw adds a syllable, so there are always enough names.
        syllables = lambda n: F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: _pick(stream, i, SYLLABLES[script])), "")
        out = F.initcap(syllables(draw + 3))
        for g in TITLES:
            out = F.when(gender == f"{g} name", F.concat(_pick(stream, 0, NAMES[g, script]), F.when(draw > 0, syllables(draw)).otherwise(""))).otherwise(out)
        return out

    return (
        F.when(kind == "email", address).when(kind == "ip", octets)
        .when(kind == "phone", F.concat(country, rewritten(F.expr("substring(entity, length(regexp_extract(entity, '^\\\\+[0-9]{1,3}(?=[ .(-])', 0)) + 1)"))))
        .when(kind == "name", _by_script(entity, name))
        .when(kind == "card", with_card_digit(rewritten(F.expr("left(entity, length(entity) - 1)"))))
        .when(kind == "account", with_account_digits(F.substring(entity, 1, 2), rewritten(F.substring(entity, 5, 99))))
        .otherwise(rewritten(entity))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct ``entities`` (``entity``, ``gender``) with their ``surrogate``, all different.

    Entities that differ only in case get surrogates that differ only in case.
    """
    kind = kind_of(F.col("entity"))
    # The stream is a column of its own, so that it is computed once for an entity and not for each of its characters.
    columns = [F.col(c) for c in ("entity", "kind", "gender", "draw", "stream")]
    drawn = lambda rows: cut(rows.withColumn("stream", random_stream(F.col("entity"), F.col("draw"), key)).withColumn("surrogate", surrogate(*columns)).drop("stream"))
    now = drawn(entities.select("entity", "gender", kind.alias("kind"), F.lit(0).alias("draw")))
    taken = cut(entities.select(F.lower("entity").alias("low")).distinct())
    least, fruitless = None, 0
    while fruitless < FRUITLESS:
        owners = now.groupBy(F.lower("surrogate").alias("low")).agg(F.min(F.lower("entity")).alias("owner"), F.max(F.lower("entity")).alias("last"))
        clash = cut(
            owners.join(taken.withColumn("real", F.lit(True)), "low", "left").filter("owner < last or real")
            .select("low", F.when(F.col("real").isNull(), F.col("owner")).alias("owner"))
        )
        left = clash.count()
        if not left:
            return now.select("entity", "gender", "surrogate")
        least, fruitless = (left, 0) if least is None or left < least else (least, fruitless + 1)
        again = now.join(clash, F.lower("surrogate") == F.col("low"), "left")
        loses = F.col("low").isNotNull() & ~F.lower("entity").eqNullSafe(F.col("owner"))
        now = drawn(again.select("entity", "gender", "kind", (F.col("draw") + loses.cast("int")).alias("draw")))
    raise ValueError("some entities have too few possible surrogates")


def _people() -> Column:
    """Parts of the names after a title in ``text``; all but the last part of a name are given names of the title's gender."""
    def parts(gender: str) -> Column:
        def of_name(name: Column) -> Column:
            words = F.split(name, " ")
            return F.transform(words, lambda word, i: F.struct(word.alias("entity"), F.when(i < F.size(words) - 1, f"{gender} name").otherwise("family name").alias("gender")))

        return F.flatten(F.transform(F.regexp_extract_all("text", F.lit(TITLED[gender]), 0), of_name))

    return F.when(F.col("text").rlike(_TITLE), F.array_distinct(F.concat(*map(parts, TITLES)))).otherwise(F.array().cast("array<struct<entity:string,gender:string>>"))


def _pattern() -> Column:
    """Pattern of all entities of a text, given its ``people``."""
    part = F.concat(F.lit("(?:"), F.array_join(F.reverse(F.array_sort(F.array_distinct("people.entity"))), "|"), F.lit(r")(?![\p{L}\p{N}])"))  # longer ones first
    return F.when(F.size("people") > 0, F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])"), part, F.lit("(?: "), part, F.lit("){0,2}"))).otherwise(PATTERN)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its personal data replaced.

    Returns ``doc_id``, ``text`` and ``n_replaced``.  A null text stays null.  Whoever knows ``key`` can
    recompute surrogates, so it must be kept like a password.
    """
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", _pattern(), 0)).otherwise(F.array().cast("array<string>"))
    rows = docs.select("doc_id", "text", _people().alias("people")).withColumn("found", found)
    private = cut(rows.filter("size(found) > 0").withColumn("digest", F.sha2("text", 256)))
    others = private.select("digest", F.explode(F.array_distinct("found")).alias("entity"), F.lit("").alias("gender"))
    mentions = others.filter(kind_of(F.col("entity")) != "name").unionAll(private.select("digest", F.inline("people")))
    mentions = cut(mentions.groupBy("digest", "entity").agg(F.max("gender").alias("gender")))
    table = surrogates(mentions.select("entity", "gender").distinct(), key)
    maps = cut(mentions.join(cut(table), ["entity", "gender"]).groupBy("digest").agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("map")))
    parts = F.split("text", _pattern(), -1)
    name = lambda found: F.array_join(F.transform(F.split(found, " "), lambda part: F.element_at("map", part)), " ")
    joined = F.concat(
        F.array_join(F.zip_with(F.slice("parts", 1, F.size("found")), "found", lambda a, b: F.concat(a, F.coalesce(F.element_at("map", b), name(b)))), ""), F.element_at("parts", -1)
    )
    replaced = private.join(maps, "digest").withColumn("parts", parts).select("doc_id", joined.alias("text"), F.size("found").alias("n_replaced"))
    clean = rows.filter("text is null or size(found) = 0").select("doc_id", "text", F.lit(0).alias("n_replaced"))
    return clean.unionAll(replaced)


def documents_without_personal_data(spark: SparkSession, folder: str, key: str = "change me") -> DataFrame:
    """The folder's ``documents`` with surrogates for personal data."""
    return replace_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), key)
