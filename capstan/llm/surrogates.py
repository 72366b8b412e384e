"""Personal data replaced by surrogates of the same kind and look.

Mail addresses, phone numbers, card numbers, network addresses and people's names
are replaced everywhere by made-up ones.  A surrogate depends on a key and on the
part of an entity that identifies it:

* a person's family name and given name each have their own surrogate, so "Mr. John
  Smith", "Ms. Smith" and a later bare "Smith" stay related;
* a phone or card number has the same one in every format; a country code stays;
* mail addresses differ by more than case.

Given names keep their gender and script, digits stay digits, and card numbers keep
a valid check digit.  Surrogates are checked against each other and against all
real entities, and drawn again until no two are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan import session as S
from capstan.llm.words import fresh_name

_TITLES = {"m": ["Mr.", "Mr", "Herr", "Monsieur", "Señor", "Sr.", "Господин"],
           "f": ["Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra.", "Госпожа"]}
# Common given names, which also mark a name without a title.
_COMMON = {"m": "Alexander Andrew Anthony Carlos Charles Christopher Daniel David Edward George Hans Henry James Jean John "
                "Joseph José Juan Klaus Luis Mark Matthew Michael Paul Peter Pierre Richard Robert Stefan Steven Thomas "
                "William Александр Алексей Дмитрий Иван Сергей",
           "f": "Alice Anna Barbara Catherine Charlotte Claire Elizabeth Emily Emma Isabelle Jane Jennifer Jessica Julia "
                "Karen Laura Linda Lucía Margaret Maria María Marie Mary Monika Nancy Patricia Sabine Sarah Sophie Susan "
                "Анна Екатерина Елена Мария Ольга"}
# Words that begin a sentence or clause more often than they end a name.
_NO_NAME = ("A An And But For He I In It On She The They We You Das Der Die Er Es Ich Sie Und Wir Elle Elles Et Il Ils Je La Le "
            "Les Nous El Ella Ellos Las Los Y Yo А В Он Она Они И Мы На Но Я")
_TITLE = "|".join(t.replace(".", r"\.") for t in [*_TITLES["m"], *_TITLES["f"]])
_GIVEN = "|".join(" ".join(_COMMON.values()).split())
# A name may be hyphenated, or go on after an inner capital or an apostrophe.
_WORD = rf"(?!(?:{'|'.join(_NO_NAME.split())})(?!\p{{L}}))\p{{Lu}}\p{{L}}*+(?:-\p{{L}}++|['’]\p{{L}}{{2,}}+)*+"
PATTERNS = {
    "mail": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "card": r"(?<![\w.])(?:\d{4}[ -]?){3}\d{4}(?![\w])",
    "network": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?!\w)",
    "name": rf"(?<![\p{{L}}\p{{N}}])(?:(?:{_TITLE}) {_WORD}(?: {_WORD})?|(?:{_GIVEN}) {_WORD})",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

GIVEN = {("f", "latin"): "Anna Clara Elena Emma Ines Julia Laura Maria Nina Sofia",
         ("m", "latin"): "Adam Bruno Daniel David Felix Hugo Leo Martin Oscar Simon",
         ("f", "cyrillic"): "Анна Вера Елена Ирина Мария Нина Ольга София",
         ("m", "cyrillic"): "Андрей Борис Виктор Иван Максим Олег Павел Роман"}
# Where those are taken, given names are put together like family names, with these endings.
ENDINGS = {("f", "latin"): "la lia na nia ra sa", ("m", "latin"): "lan len lo no ro ton",
           ("f", "cyrillic"): "ла лия на ня ра са", ("m", "cyrillic"): "лан лен мир рат сей тон"}
FAMILY = {"latin": ["Al Ber Cor Dal Fen Gar Hol Kel Lam Mar Nor Per Ros Sol Tor Val Wes",
                    "a be di e ga i lo me ni o ra so ta u vi", "bach berg dale field ford land man mond ner ris son ton"],
          "cyrillic": ["Бел Вол Гор Зим Кор Лес Мор Нов Пол Сол Тих Яс", "а е и о у", "вич вко дин зин нко рин"]}
# Digits that tell phone numbers apart; those before them are a country or trunk code.
PHONE_DIGITS = 10


def _digest(key: str, turn: int) -> Column:
    """64 hexadecimal digits that depend on the key, the entity and the turn."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(turn)), F.col("kind"), F.col("entity")), 256)


def _pick(choices: str | list[str], number: Column) -> Column:
    values = choices.split() if isinstance(choices, str) else choices
    return F.element_at(F.array(*[F.lit(v) for v in values]), (number % len(values) + 1).cast("int"))


def _number(digest: Column, at: int) -> Column:
    return F.conv(F.substring(digest, at, 8), 16, 10).cast("long")


def _redrawn(entity: Column, digest: Column) -> Column:
    """``entity`` with other digits and letters at the same places.

    The digest supplies one character after the other, over again for long
    entities; signs stay, and so does a leading digit's not being zero.
    """
    chars = F.split(entity, "")

    def draw(char: Column, at: Column) -> Column:
        code = F.conv(F.substring(digest, (at % 31 * 2 + 1).cast("int"), 2), 16, 10).cast("int")
        letter = F.char(F.lit(97) + (code + at) % 26)
        return (F.when(char.rlike("[1-9]"), (code % 9 + 1).cast("string")).when(char == "0", (code % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(chars, draw), "")


def _with_check_digit(number: Column) -> Column:
    """``number`` with the last of its 16 digits set so that it is a valid card number."""
    digits = F.filter(F.split(number, ""), lambda c: c.rlike(r"\d"))
    doubled = F.transform(digits, lambda c, at: F.when(at == 15, 0).when(at % 2 == 1, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _composed(parts: list[str], digest: Column, turn: int) -> Column:
    """A name of three syllables, or several such names with hyphens at later turns."""
    return F.concat_ws("-", *[F.concat(*[_pick(p, _number(digest, 9 + 8 * k + 11 * double)) for k, p in enumerate(parts)])
                              for double in range(min(turn, 2) + 1)])


def _surrogate(key: str, turn: int) -> Column:
    """The surrogate of column ``entity`` of kind ``kind`` at one turn.

    Later turns draw from more values, so that there are always enough.
    """
    digest, kind = _digest(key, turn), F.col("kind")
    script = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for s, parts in FAMILY.items():
        name = F.when((kind == "family") & (script == s), _composed(parts, digest, turn)).otherwise(name)
        for g in "fm":
            drawn = _composed([*parts[:2], ENDINGS[g, s]], digest, turn - 1) if turn else _pick(GIVEN[g, s], _number(digest, 1))
            name = F.when((kind == f"given {g}") & (script == s), drawn).otherwise(name)
    octets = F.concat_ws(".", F.lit(str(10 + turn % 200)), *[(_number(digest, 1 + 8 * k) % 254 + 1).cast("string") for k in range(3)])
    at = F.instr("entity", "@")
    mail = F.concat(_redrawn(F.substring(F.col("entity"), F.lit(1), at - 1), digest), F.lit("@mail"),
                    (_number(digest, 33) % 1000 ** min(turn + 1, 3)).cast("string"), F.lit(".example.org"))
    return (F.when(kind == "mail", mail).when(kind == "network", octets)
            .when(kind == "card", _with_check_digit(_redrawn(F.col("entity"), digest)))
            .when(kind == "phone", _redrawn(F.col("entity"), digest)).otherwise(name))


def _kind(mention: Column) -> Column:
    kind = F.lit("phone")
    for name in ("network", "card", "mail"):
        kind = F.when(mention.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return F.when(mention.rlike(r"^\p{L}[^@]*$"), "name").otherwise(kind)


def _title(name: Column) -> Column:
    return F.regexp_extract(name, f"^(?:{_TITLE}) ", 0)


def _name_words(name: Column) -> Column:
    """The given name, if there is one, and the family name, each with its kind."""
    title = _title(name)
    words = F.split(F.substring(name, F.length(title) + 1, F.length(name)), " ")
    female = F.rtrim(title).isin(_TITLES["f"]) | ((title == "") & F.get(words, F.lit(0)).isin(_COMMON["f"].split()))
    return F.transform(words, lambda word, at: F.struct(
        F.when(at == F.size(words) - 1, "family").when(female, "given f").otherwise("given m").alias("kind"), word.alias("word")))


def _identity(mention: Column, kind: Column) -> Column:
    """What identifies a mention that is no name."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    return F.when(kind == "phone", F.right(digits, F.lit(PHONE_DIGITS))).when(kind == "card", digits).otherwise(F.lower(mention))


def _formatted(mention: Column, digits: Column) -> Column:
    """``mention`` with its last digits replaced by ``digits``."""
    def draw(char: Column, at: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(mention, at + 2, F.length(mention)), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]") & (after < F.length(digits)),
                      F.substring(digits, F.length(digits) - after, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(mention, ""), draw), "")


def surrogates(entities: DataFrame, key: str, folder: str) -> DataFrame:
    """``kind``, ``entity`` and ``surrogate`` for every distinct ``entity`` of a ``kind``.

    A surrogate equal to another, or to a real entity, is drawn again.
    """
    spark = entities.sparkSession
    entities.select("kind", "entity").distinct().write.parquet(f"{folder}/entities")
    real = spark.read.parquet(f"{folder}/entities")
    todo, settled, turn = real, None, 0
    who = F.concat_ws("|", "kind", "entity").alias("who")
    while True:
        drawn = todo.withColumn("surrogate", _surrogate(key, turn))
        taken = real.select(F.col("entity").alias("low")).distinct().withColumn("who", F.lit(""))
        if settled is not None:
            taken = taken.unionByName(settled.select(F.lower("surrogate").alias("low"), who))
        rivals = drawn.select(F.lower("surrogate").alias("low"), who).unionByName(taken)
        # The first of several may keep it, unless it is a real entity or was given out before.
        owner = rivals.groupBy("low").agg(F.min("who").alias("owner"))
        if settled is not None:
            before = taken.groupBy("low").agg(F.min("who").alias("earlier"))
            owner = owner.join(before, "low", "left").select("low", F.coalesce("earlier", "owner").alias("owner"))
        path = f"{folder}/turn-{turn}"
        drawn.withColumn("low", F.lower("surrogate")).join(owner, "low").select(
            "entity", "kind", "surrogate", (who == F.col("owner")).alias("free")).write.parquet(path)
        now = spark.read.parquet(path)
        free = now.filter("free").drop("free")
        settled = free if settled is None else settled.unionByName(free)
        todo, turn = now.filter("not free").select("entity", "kind"), turn + 1
        if not todo.take(1):
            return settled


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts, and a last column: a map of how many
    entities of each kind were replaced.

    A name found in a document is also replaced where it stands alone there.  Null
    texts stay null.  Texts without an entity pass through unchanged.
    """
    spark = docs.sparkSession
    folder = S.work_dir(spark, "surrogates")
    row, count, found, given_by, r = (fresh_name(docs.columns, n) for n in (
        "row_no", "replaced", "entities", "surrogate_of", "mentioned_in"))
    marked = docs.withColumn(found, F.coalesce(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(ANY), F.lit(0)),
                                               F.array().cast("array<string>")))
    plain = marked.filter(F.size(found) == 0).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.create_map().cast("map<string,int>").alias(count))
    # Written once, so that row numbers stay the same when a task runs again.
    kinds = F.transform(found, lambda e: F.struct(e.alias("text"), _kind(e).alias("kind")))
    marked.filter(F.size(found) > 0).withColumn(found, kinds).withColumn(
        row, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    names = F.flatten(F.transform(F.filter(found, lambda e: e["kind"] == "name"), lambda e: _name_words(e["text"])))
    parts = F.concat(F.transform(names, lambda n: F.struct(n["kind"].alias("kind"), F.lower(n["word"]).alias("entity"))),
                     F.transform(F.filter(found, lambda e: e["kind"] != "name"), lambda e: F.struct(
                         e["kind"].alias("kind"), _identity(e["text"], e["kind"]).alias("entity"))))
    mentions = rows.select(F.col(row).alias(r), F.explode(F.array_distinct(parts)).alias("part")).select(r, "part.*")
    tables = mentions.join(surrogates(mentions, key, folder), ["kind", "entity"]).groupBy(r).agg(F.map_from_entries(
        F.collect_list(F.struct(F.concat_ws("|", "kind", "entity"), "surrogate"))).alias(given_by))

    def given(kind: Column, entity: Column) -> Column:
        return F.element_at(F.col(given_by), F.concat_ws("|", kind, entity))

    def renamed(name: Column) -> Column:
        new = given(name["kind"], F.lower(name["word"]))
        return F.when((F.length(name["word"]) > 1) & (name["word"] == F.upper(name["word"])), F.upper(new)).otherwise(new)

    def replaced(e: Column) -> Column:
        new = given(e["kind"], _identity(e["text"], e["kind"]))
        return (F.when(e["kind"] == "name", F.concat(_title(e["text"]), F.array_join(F.transform(_name_words(e["text"]), renamed), " ")))
                .when(e["kind"].isin("phone", "card"), _formatted(e["text"], new)).otherwise(new))

    # The text between the entities, and the surrogates in between.
    between = F.split(F.col(f"`{text}`"), ANY, -1)
    rebuilt = F.array_join(F.zip_with(between, F.transform(found, replaced), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    # Then the names that stand alone, longer ones first, as written and in capitals.
    alone = F.array_sort(F.array_distinct(F.flatten(F.transform(F.filter(names, lambda n: F.length(n["word"]) > 1), lambda n: F.array(*[
        F.struct((-F.length(n["word"])).alias("order"), case(n["word"]).alias("word"), case(renamed(n)).alias("new"))
        for case in (lambda c: c, F.upper)])))))
    rebuilt = F.aggregate(alone, rebuilt, lambda done, n: F.regexp_replace(
        done, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), n["word"], F.lit(r"(?![\p{L}\p{N}])")), n["new"]))
    own_kinds = F.transform(found, lambda e: e["kind"])
    counts = F.map_from_entries(F.transform(F.array_distinct(own_kinds), lambda k: F.struct(
        k, F.size(F.filter(own_kinds, lambda other: other == k)))))
    changed = rows.join(tables, F.col(row) == F.col(r)).select(
        *[rebuilt.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns], counts.alias(count))
    return plain.unionByName(changed)
