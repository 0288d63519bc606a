"""Replacing personal data and credentials in texts by consistent stand-ins.

What is found keeps its kind and its look: a phone number its country code and its
punctuation, a card number its length and a valid check digit, a titled name its
gender and its script.  The stand-in follows from a secret and the value alone, so a
person or address is replaced alike in every document, whatever its case or spacing.
Each part of a name has its own stand-in, so a surname alone and the full name agree.
A title shows what is a name; where the document has it again without one, it is
replaced as well.
A check over all distinct values finds stand-ins that two values share or that exist
in the texts already, and draws those anew until none is left.  Short values have few
stand-ins of their length, so later draws are longer.

Only native Spark operations are used.  Addresses come from reserved ranges and names,
so none of them belongs to anybody.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlens.llm.storage import settle

#: Titles that announce a name, by the gender they tell.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Госпожа", "госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "Господин", "господин"],
}
#: Given names for stand-ins, by gender and script.
GIVEN_NAMES = {
    ("female", "latin"): ["Ada", "Clara", "Emma", "Ines", "Julia", "Laura", "Maria", "Nora"],
    ("male", "latin"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Leon", "Martin", "Oscar"],
    ("female", "cyrillic"): ["Анна", "Вера", "Дарья", "Ирина", "Мария", "Нина", "Ольга", "Юлия"],
    ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
}
#: Syllables that surnames are put together from.
SYLLABLES = {
    "latin": ["ba", "den", "fil", "gor", "hal", "ker", "lin", "mar", "nev", "ros", "sten", "tal", "ver", "wes", "yor", "zan"],
    "cyrillic": ["ба", "вер", "гор", "дан", "жел", "зан", "кор", "лин", "мар", "нев", "пет", "рос", "сел", "тал", "фил", "хол"],
}
#: Draws with the look of the value; each one after them is longer by a sign or syllable.
PLAIN_DRAWS = 5
#: Up to so many redrawn values in all texts together are sent to every executor.
FEW_REDRAWN = 200_000
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
#: A part of a name, with inner capitals, hyphens and apostrophes, but no title.
NAME_PART = rf"(?!(?:{_TITLE})(?!\p{{L}}))\p{{Lu}}(?:[\p{{L}}\p{{M}}]+|['’]\p{{Lu}}[\p{{L}}\p{{M}}]+)(?:[-'’]\p{{Lu}}[\p{{L}}\p{{M}}]+)*"
#: Initials and small words before a part of a name; they stay.
_LINKS = r"(?:(?:von|van|de|der|den|del|della|di|da|du|la|le|ten|ter|zu|zum|zur|\p{Lu}\.) )*"
TITLED_NAME = rf"(?<!\p{{L}})(?:{_TITLE})\.? {_LINKS}{NAME_PART}(?: {_LINKS}{NAME_PART})*"

ADDRESS = r"^\d{1,3}(\.\d{1,3}){3}$"
#: What counts as personal data or a credential besides names, one alternative for each form.
PATTERN = "|".join(
    [
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",  # e-mail address
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",  # IPv4 address
        r"(?<![\p{L}\d])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",  # international phone
        r"(?<![\p{L}\d])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",  # national phone
        r"(?<![\p{L}\d])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\d])",  # payment card
        r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])",  # access key
        r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])",  # token in hexadecimal digits
        r"(?i:(?<![a-z])(?:password|passwd|secret|api_key)=(?=[_-]*[\p{L}\p{N}])[\p{L}\p{N}_-]+)",  # assigned secret
    ]
)

#: Texts with something to replace have a digit, one of these signs, a key or a titled name; most have none.
HINT = "[0-9@=]|AKIA|[" + "".join(sorted({t[0] for ts in TITLES.values() for t in ts})) + "](?:" + "|".join(
    sorted({t[1:] for ts in TITLES.values() for t in ts})
) + r")\.? \p{L}"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once.

    A column used in several places is copied into the plan for each, and copies multiply where such columns nest."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits as payment cards count them; a multiple of 10 is valid."""
    counted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (i % 2 + 1))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def kind_of(value: Column) -> Column:
    """The kind of a match of ``PATTERN`` or of a name; NULL for a long number that is no valid card."""
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(ADDRESS), "address")
        .when(value.contains("="), "secret")
        .when(value.rlike("^AKIA"), "access_key")
        .when(value.rlike("^[0-9A-Fa-f]{32,}$"), "token")
        .when(value.rlike(r"^\p{L}"), "person")
        .when(value.rlike(r"^\d{4}([ -]?\d{4}){2}[ -]?\d+$"), F.when(_check_sum(_digits(value)) % 10 == 0, "card"))
        .otherwise("phone")
    )


def identity_of(value: Column) -> Column:
    """What stays the same when a value is written with other case or punctuation.

    The dots of an address tell its numbers apart, so they stay."""
    return F.when(value.rlike(ADDRESS), value).otherwise(F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def stand_in(kind: Column, value: Column, attempt: Column, secret: str) -> Column:
    """The replacement for a value; another one for each ``attempt``."""
    random = F.sha2(F.concat_ws("|", F.lit(secret), kind, attempt.cast("string"), identity_of(value)).cast("binary"), 512)
    return _once(random, lambda drawn: _drawn(kind, value, attempt, drawn))


def _drawn(kind: Column, value: Column, attempt: Column, random: Column) -> Column:
    """The stand-in that follows from ``random``, 128 hexadecimal digits."""
    extra = F.greatest(attempt - (PLAIN_DRAWS - 1), F.lit(0))
    more = F.substr(F.sha2(random.cast("binary"), 512), F.lit(1), extra)
    more_letters, more_digits = F.translate(more, "0123456789", "ghijkmnpqr"), F.translate(more, "abcdef", "012345")

    def draw(place: Column | int, n: int) -> Column:
        """A number below n for a place in the value."""
        at = (F.lit(place) if isinstance(place, int) else place) % 32 * 4 + 1
        return (F.conv(F.substr(random, at.cast("int"), F.lit(4)), 16, 10).cast("int") % n).cast("int")

    def pick(letters: str, place: Column) -> Column:
        return F.substr(F.lit(letters), draw(place, len(letters)) + 1, F.lit(1))

    def reshaped(part: Column, first: int = 0, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
        """Letters for letters of the same script and case, digits for digits, the rest as it is."""

        def one(c: Column, i: Column) -> Column:
            place = F.regexp_count(F.substr(part, F.lit(1), i + 1), F.lit(r"[\p{L}\p{N}]")) + first
            new = F.when(c.rlike(r"\p{N}"), pick("0123456789", place)).when(
                c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", place)
            ).when(c.rlike(r"\p{L}"), pick(letters, place)).otherwise(c)
            return _once(new, lambda n: F.when(c.rlike(r"\p{Lu}"), F.upper(n)).otherwise(n))

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def after(pattern: str, renew) -> Column:
        """Keep what the pattern matches at the start and renew the rest."""
        head = F.regexp_extract(value, pattern, 0)
        return F.concat(head, renew(F.substr(value, F.length(head) + 1, F.length(value))))

    def name() -> Column:
        """A surname of syllables, or a given name, with syllables from the second draw on."""
        script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
        start = ending = F.lit("")
        for (gender, s), names in GIVEN_NAMES.items():
            start = F.when((kind == f"{gender} name") & (script == s), F.element_at(F.array(*map(F.lit, names)), draw(0, len(names)) + 1)).otherwise(start)
        places = F.slice(F.sequence(F.lit(1), F.lit(32)), F.lit(1), F.when(kind == "surname", extra + 4).otherwise(attempt))
        for s, parts in SYLLABLES.items():
            chosen = F.transform(places, lambda i: F.element_at(F.array(*map(F.lit, parts)), draw(i, len(parts)) + 1))
            ending = F.when(script == s, F.array_join(chosen, "")).otherwise(ending)
        new = F.initcap(F.concat(start, ending))
        return _once(new, lambda n: F.when(value == F.upper(value), F.upper(n)).otherwise(n))

    account, host = F.substring_index(value, "@", 1), F.regexp_extract(value, "@([^.]+)", 1)
    card = F.concat(F.substr(value, F.lit(1), F.lit(1)), reshaped(F.substr(value, F.lit(2), F.length(value) - 2)), more_digits)

    def checked(card: Column) -> Column:
        return F.concat(card, ((10 - _check_sum(F.concat(_digits(card), F.lit("0"))) % 10) % 10).cast("string"))

    first = F.when(extra > 0, draw(0, 256)).otherwise(draw(0, 15) + 240)  # the reserved range until it is crowded
    address = F.concat_ws(".", *(n.cast("string") for n in (first, draw(1, 256), draw(2, 256), draw(3, 256))))
    return (
        F.when(kind == "email", F.concat(reshaped(account), more_letters, F.lit("@"), reshaped(host, 20), F.lit(".example.org")))
        .when(kind == "address", address)
        .when(kind == "card", _once(card, checked))
        .when(kind == "phone", F.concat(after(r"^\+\d{1,3}(?=[ .(-])", reshaped), more_digits))
        .when(kind == "secret", F.concat(after("^[^=]*=", reshaped), more_letters))
        .when(kind == "access_key", after("^AKIA", reshaped))
        .when(kind == "token", reshaped(value, letters="abcdef"))
        .when(kind.isin("surname", "female name", "male name"), name())
        .otherwise(value)
    )


def _names(text: Column) -> Column:
    """Parts of the titled names in a text, ``(kind, identity, part)``, surnames first."""

    def parts(titled: Column) -> Column:
        return F.regexp_extract_all(F.regexp_replace(titled, rf"^(?:{_TITLE})\.? ", ""), F.lit(NAME_PART), F.lit(0))

    def as_kind(kind: Column, part: Column) -> Column:
        return F.struct(kind.alias("kind"), identity_of(part).alias("identity"), F.lower(part).alias("part"))

    def given(titled: Column) -> Column:
        gender = F.when(titled.rlike(rf"^(?:{'|'.join(TITLES['female'])})(?!\p{{L}})"), "female name").otherwise("male name")
        return F.transform(F.slice(parts(titled), F.lit(1), F.size(parts(titled)) - 1), lambda part: as_kind(gender, part))

    titled = F.regexp_extract_all(text, F.lit(TITLED_NAME), F.lit(0))
    surnames = F.transform(titled, lambda t: as_kind(F.lit("surname"), F.element_at(parts(t), -1)))
    return F.array_distinct(F.concat(surnames, F.flatten(F.transform(titled, given))))


def _pattern(known: Column) -> Column:
    """``PATTERN``, and the names made of ``known`` parts (joined by |; NULL for none) in any case but small letters."""
    part = F.concat(F.lit(r"(?=\p{Lu})(?iu:"), known, F.lit(r")(?![\p{L}\p{M}])"))
    names = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{M}\p{N}])"), part, F.lit(f"(?: {_LINKS}"), part, F.lit(")*"))
    return F.coalesce(names, F.lit(PATTERN))


def _redrawn(values: DataFrame, secret: str) -> DataFrame:
    """Values whose first stand-in is not theirs alone, with the attempt that gives one that is.

    ``values`` has each ``kind`` and ``identity`` once, with one spelling as ``value``.
    Stand-ins grow with the attempt and their number with them, so that all find one.
    """
    values = settle(values.withColumn("attempt", F.lit(0)))
    while True:
        drawn = values.withColumn("stand_in", _once(stand_in(F.col("kind"), F.col("value"), F.col("attempt"), secret), identity_of))
        owners = drawn.groupBy("kind", "stand_in").agg(F.min("identity").alias("owner"), F.count("*").alias("n"))
        shared = owners.where("n > 1").select("kind", "stand_in", "owner")
        existing = owners.join(values.select("kind", F.col("identity").alias("stand_in")), ["kind", "stand_in"], "left_semi")
        taken = settle(shared.unionByName(existing.select("kind", "stand_in", F.lit(None).cast("string").alias("owner"))))
        if taken.isEmpty():
            return values.where("attempt > 0").select("kind", "identity", "attempt")
        again = taken.groupBy("kind", "stand_in").agg(F.min(F.struct(F.col("owner").isNotNull(), "owner"))["owner"].alias("owner"), F.lit(1).alias("again"))
        values = settle(
            drawn.join(again, ["kind", "stand_in"], "left").select(
                "kind", "identity", "value",
                (F.col("attempt") + F.when(F.col("again").isNotNull() & ~F.col("identity").eqNullSafe(F.col("owner")), 1).otherwise(0)).alias("attempt"),
            )
        )


def replace_personal_data(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """Rows ``(doc, text, n_replaced, kinds)``: every row of ``docs`` as a struct, and its new text.

    ``doc`` has all columns but the text.  A NULL text stays NULL, a text without personal
    data stays as it is, and rows may repeat.  Whoever has ``secret`` can recompute the
    stand-in of a value, so it must be kept.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).alias("none")]
    read = docs.select(F.struct(*others).alias("doc"), F.col(text_col).alias("text"))
    read = read.withColumn("names", F.when(F.col("text").rlike(HINT), _names(F.col("text"))))
    known = F.array_join(F.sort_array(F.col("names.part"), asc=False), "|")  # a longer name before its own start
    read = read.withColumn("known", F.when(F.size("names") > 0, known))

    def parts(found: Column) -> Column:
        """What has a stand-in of its own: the words of a name, or all that was found."""

        def name_part(word: Column) -> Column:
            same = F.filter("names", lambda n: n["identity"] == identity_of(word))
            return F.struct(F.get(same, F.lit(0))["kind"].alias("kind"), word.alias("value"))

        whole = F.array(F.struct(found["kind"].alias("kind"), found["value"].alias("value")))
        return F.when(found["kind"] == "person", F.transform(F.split(found["value"], " "), name_part)).otherwise(whole)

    found = F.when(F.col("names").isNotNull(), F.regexp_extract_all(F.col("text"), _pattern(F.col("known")), F.lit(0)))
    found = F.transform(found, lambda v: F.struct(kind_of(v).alias("kind"), v.alias("value")))
    found = F.transform(found, lambda f: F.struct(f["kind"].alias("kind"), parts(f).alias("parts")))
    read = read.withColumn("found", F.coalesce(found, F.array().cast("array<struct<kind:string,parts:array<struct<kind:string,value:string>>>>"))).drop("names")
    values = (
        read.select(F.inline(F.flatten("found.parts"))).where("kind is not null")
        .groupBy("kind", identity_of(F.col("value")).alias("identity")).agg(F.min("value").alias("value"))
    )
    redrawn = _redrawn(values, secret)
    if redrawn.isEmpty():
        read = read.withColumn("attempts", F.create_map().cast("map<string,int>"))
    else:
        read = read.withColumn("row_hash", F.xxhash64("text"))
        attempts = (
            read.select("row_hash", F.inline(F.flatten("found.parts")))
            .select("row_hash", "kind", identity_of(F.col("value")).alias("identity"))
            .join(redrawn, ["kind", "identity"])
            .groupBy("row_hash")
            .agg(F.map_from_entries(F.collect_set(F.struct(F.concat("kind", "identity"), "attempt"))).alias("attempts"))
        )
        attempts = settle(attempts)
        if attempts.agg(F.coalesce(F.sum(F.size("attempts")), F.lit(0))).first()[0] <= FEW_REDRAWN:
            attempts = F.broadcast(attempts)  # so that texts stay where they are
        read = read.join(attempts, "row_hash", "left")

    def renewed(found: Column) -> Column:
        def with_attempt(p: Column) -> Column:
            attempt = F.try_element_at("attempts", F.concat(p["kind"], identity_of(p["value"])))
            return F.struct(p["kind"].alias("kind"), p["value"].alias("value"), F.coalesce(attempt, F.lit(0)).alias("attempt"))

        new = F.transform(F.transform(found["parts"], with_attempt), lambda p: stand_in(p["kind"], p["value"], p["attempt"], secret))
        return F.array_join(new, " ")

    gaps = F.split(F.col("text"), _pattern(F.col("known")), -1)
    text = F.array_join(F.zip_with(gaps, F.transform("found", renewed), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    kinds = F.filter("found.kind", lambda k: k.isNotNull())
    some = F.size("found") > 0
    return read.select(
        "doc", F.when(some, text).otherwise(F.col("text")).alias("text"),
        F.when(some, F.size(kinds)).otherwise(0).alias("n_replaced"),
        F.when(some, F.array_sort(F.array_distinct(kinds))).otherwise(F.array().cast("array<string>")).alias("kinds"),
    )


def without_personal_data(spark: SparkSession, root: str, secret: str = "replace this in production") -> DataFrame:
    """All ``documents`` with stand-ins in their texts, how many, and of which kinds."""
    replaced = replace_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), secret)
    return replaced.select("doc.doc_id", "text", "n_replaced", "kinds")
