"""Personal data replaced by invented data of the same kind.

Entities are found by patterns. Each distinct value gets a surrogate made from
a keyed hash, so a person or number stays the same one everywhere, and nobody
without the key can tell which it was. Surrogates keep type and format: the
layout of a number, the case of letters, the gender and script of a name. A
surrogate that another value has, or that occurs in the corpus itself, is
drawn again. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.llm.common import free_name, stored

# Titles before a name, by the gender they tell (n: none).
TITLES = {
    "m": "Mr|Herr|Monsieur|Señor|Sr|Господин",
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа",
    "n": "Dr|Prof",
}
# Common given names, which tell a person without a title when more names follow.
KNOWN = {
    "m": "Adam|Albert|Alexander|Andrew|Anthony|Antonio|Arthur|Brian|Carlos|Charles|Christopher|Daniel|David|Donald|Edward|Eric|"
    "François|Franz|Fritz|George|Günter|Hans|Heinrich|Henry|Jacques|James|Jason|Javier|Jean|Jeffrey|Johann|John|Jorge|José|Joseph|"
    "Joshua|Juan|Jürgen|Kenneth|Kevin|Klaus|Larry|Louis|Luis|Manuel|Martin|Matthew|Michael|Michel|Miguel|Nicolas|Otto|Pablo|Patrick|"
    "Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Ronald|Stefan|Stephen|Steven|Thomas|Timothy|Tom|Walter|Werner|William|Wolfgang|"
    "Александр|Алексей|Андрей|Борис|Владимир|Дмитрий|Иван|Михаил|Николай|Павел|Сергей",
    "f": "Alice|Amanda|Amy|Angela|Anna|Anne|Ashley|Barbara|Brigitte|Carmen|Carol|Catherine|Christine|Claudia|Deborah|Donna|Elena|"
    "Elizabeth|Emily|Emma|Françoise|Helen|Helga|Ingrid|Isabel|Jane|Jennifer|Jessica|Julia|Karen|Katharina|Kimberly|Laura|Linda|Lisa|"
    "Lucía|Margaret|Maria|María|Marie|Mary|Melissa|Michelle|Monika|Nancy|Nathalie|Nicole|Patricia|Petra|Rachel|Rebecca|Renate|Ruth|"
    "Sabine|Sandra|Sarah|Sharon|Sophie|Stephanie|Susan|Sylvie|Teresa|Ursula|Анна|Вера|Екатерина|Елена|Ирина|Мария|Наталья|Ольга|Татьяна",
}
TITLE = "|".join(TITLES.values())
# What no letter, digit, or name joined by a hyphen or apostrophe comes before.
START = r"(?<![\p{L}\p{N}_])(?<!\p{L}['’-])"
NAME = r"\p{Lu}(?:\p{L}|['’-]\p{L}{2}){1,40}"
# Words before a family name: given names, initials, and particles.
BEFORE = (
    rf"(?:(?!(?:{TITLE})\b)(?:{NAME}|\p{{Lu}}\.?)|von(?: de[rmn])?|van(?: de[rn]?)?|de(?: l[ae]| l[ao]s)?|del|della|di|da|dos|du|ten|ter|bin|ibn) "
)
# Patterns by type, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    "secret": r"(?<![\w-])(?i:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\x22']?[\w+/=-]{8,256}",
    "access_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4}(?!\w)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w)",
    "person": rf"{START}(?=\p{{Lu}})(?:(?:(?:{TITLE})\.? ){{1,4}}(?:{BEFORE}){{0,6}}|(?=(?:{'|'.join(KNOWN.values())}) )(?:{BEFORE}){{1,6}})(?!(?:{TITLE})\b){NAME}",
}
ANY = "|".join(PATTERNS.values())

# Given names by gender and script, and syllables of family names by script.
GIVEN = {
    "m_latin": "Adam Bruno David Emil Felix Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul Simon Victor",
    "f_latin": "Alice Bella Clara Diana Elena Flora Greta Helen Irene Julia Laura Maria Nora Olivia Sofia Vera",
    "n_latin": "Alex Andrea Charlie Dana Eden Jamie Jordan Kim Lee Marion Morgan Nico Robin Sam Sascha Taylor",
    "m_cyrillic": "Антон Борис Иван Олег",
    "f_cyrillic": "Анна Вера Нина Ольга",
    "n_cyrillic": "Саша Женя Валя Шура",
}
SYLLABLES = {
    "latin": "ba den dor fel gar hol kan ler mar nev ost per ran sol tam vin",
    "cyrillic": "ба ден дор фел гар хол кан лер мар нев ост пер ран сол там вин",
}
HEX = "0123456789abcdef"


def _kind(raw: Column) -> Column:
    """The type of an entity found by any of the patterns."""
    kind = F.lit("person")
    for name, pattern in reversed(list(PATTERNS.items())[:-1]):
        kind = F.when(raw.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _title(raw: Column) -> Column:
    """The titles before a name, with the space after them."""
    return F.regexp_extract(raw, rf"^(?:(?:{TITLE})\.? )*", 0)


def _name_words(raw: Column) -> Column:
    """The words of a person's name after the titles."""
    return F.split(F.substr(raw, F.length(_title(raw)) + 1), " ")


def _is_name(word: Column) -> Column:
    """Whether a word of a name is more than an initial or a particle."""
    return word.rlike(r"^\p{Lu}[^.]")


def _values(raw: Column, kind: Column) -> Column:
    """The parts of an entity that are replaced: ``type`` and ``value``, one for most types, a name's words for persons.

    Equal values are one thing: case and layout don't matter.
    """
    words = F.filter(_name_words(raw), _is_name)
    gender = F.lit("n")
    for names in (KNOWN, TITLES):
        for g in ("m", "f"):
            gender = F.when(raw.rlike(f"^(?:{names[g]})\\.? "), F.lit(g)).otherwise(gender)
    script = F.when(raw.rlike(r"\p{IsCyrillic}{2}"), F.lit("cyrillic")).otherwise(F.lit("latin"))

    def part(name: Column, value: Column) -> Column:
        return F.struct(F.concat_ws("_", name, script).alias("type"), F.lower(value).alias("value"))

    last = F.size(words) - 1
    person = F.transform(words, lambda w, i: part(F.when(i == last, F.lit("family")).otherwise(F.concat(F.lit("given_"), gender)), w))
    digits = F.regexp_replace(raw, r"\D", "")
    value = (
        F.when(kind == "email", F.lower(raw))
        .when(kind == "secret", F.regexp_extract(raw, r"^\w+\s*[=:]\s*[\x22']?(.*)$", 1))
        .when(kind == "phone", F.substring(digits, -10, 10))
        .when(kind.isin("card", "national_id"), digits)
        .when(kind == "iban", F.replace(raw, F.lit(" "), F.lit("")))
        .otherwise(raw)
    )
    return F.when(kind == "person", person).otherwise(F.array(F.struct(kind.alias("type"), value.alias("value"))))


def _number(digest: Column, place: int) -> Column:
    """A number below 65,536 from four hexadecimal digits."""
    return F.conv(F.substring(digest, 1 + 4 * place, 4), 16, 10).cast("int")


def _pick(words: str, digest: Column, place: int) -> Column:
    options = words.split()
    return F.get(F.array(*map(F.lit, options)), _number(digest, place) % len(options))


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The invented value for one value. Drawing again gives another, and longer names each time."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, attempt), 512)
    decimal = F.translate(digest, "abcdef", "012345")

    def filled(start: int) -> Column:
        """Characters of the same class from ``start`` on, and those before as they are."""
        stream = lambda i: F.substr(digest, i % 128 + 1, F.lit(1))
        hexadecimal = ~value.rlike("[g-zG-Z]")
        letter = lambda i: F.when(hexadecimal, F.translate(stream(i), "0123456789", "fedcbafedc")).otherwise(
            F.translate(stream(i), HEX, "ghjkmnpqrstuvwxy")
        )
        change = lambda c, i: (
            F.when(i < start, c)
            .when(c.rlike("[0-9]"), F.translate(stream(i), "abcdef", "012345"))
            .when(c.rlike("[a-z]"), letter(i))
            .when(c.rlike("[A-Z]"), F.upper(letter(i)))
            .otherwise(c)
        )
        return F.array_join(F.transform(F.split(value, ""), change), "")

    # A card number's last digit makes its Luhn sum a multiple of ten.
    body = F.concat(F.substring(value, 1, 1), F.substr(decimal, F.lit(1), F.length(value) - 2))
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    luhn = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), lambda d, i: F.when(i % 2 == 0, doubled(d.cast("int"))).otherwise(d.cast("int"))),
        F.lit(0),
        lambda a, d: a + d,
    )
    octet = lambda i: (_number(digest, i) % 254 + 1).cast("string")
    local = F.translate(F.substring(digest, 1, 6), HEX, "bcdfghjklmnprstv")

    def made_up(script: str, syllables: Column, start: int = 0) -> Column:
        """A capitalised name of so many syllables."""
        options = F.array(*map(F.lit, SYLLABLES[script].split()))
        place = lambda i: F.conv(F.substr(digest, (i + start) % 128 + 1, F.lit(1)), 16, 10).cast("int")
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), syllables), lambda i: F.get(options, place(i))), ""))

    names = F.lit(None).cast("string")
    for group, given in GIVEN.items():
        first = _pick(given, digest, 0)
        double = F.concat_ws("-", first, made_up(group[2:], attempt + 1, start=8))
        names = F.when(kind == f"given_{group}", F.when(attempt > 0, double).otherwise(first)).otherwise(names)
    for script in SYLLABLES:
        names = F.when(kind == f"family_{script}", made_up(script, attempt + 3)).otherwise(names)
    # As many digits as the original has, so that none are lost in its layout.
    phone = F.concat(F.translate(F.substring(decimal, 1, 1), "01", "23"), F.substr(decimal, F.lit(2), F.length(value) - 1))
    return (
        F.when(kind == "email", F.concat(local, F.lit("."), F.substring(decimal, 9, 4), F.lit("@example."), _pick("com net org", digest, 5)))
        .when(kind == "ip", F.concat_ws(".", *(octet(i) for i in range(4))))
        .when(kind == "card", F.concat(body, ((10 - luhn % 10) % 10).cast("string")))
        .when(kind == "phone", phone)
        .when(kind == "national_id", F.substring(decimal, 1, 9))
        .when(kind == "access_key", filled(4))
        .when(kind == "iban", filled(2))
        .when(kind == "secret", filled(0))
        .otherwise(names)
    )


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct ``type`` and ``value``.

    No two values of a type share one, and none is itself a value of the type:
    those are drawn again until there are none left. Few ever are.
    """
    values = stored(values.select("type", "value").distinct(), "entities")
    done, left, attempt = None, values, 0
    while done is None or not left.isEmpty():
        drawn = left.select("type", "value", _surrogate(F.col("type"), F.col("value"), F.lit(attempt), key).alias("surrogate"))
        taken = values.select("type", F.col("value").alias("surrogate"))
        # Names are compared in lower case, as the values are.
        match = F.when(F.col("type").rlike("^(given|family)_"), F.lower("surrogate")).otherwise(F.col("surrogate"))
        if done is not None:
            taken = taken.unionAll(done.select("type", match.alias("surrogate")))
        drawn = drawn.withColumn("match", match).join(taken.select("type", F.col("surrogate").alias("match"), F.lit(True).alias("used")).distinct(), ["type", "match"], "left")
        first = drawn.filter("used is null").groupBy("type", "match").agg(F.min("value").alias("value"), F.min_by("surrogate", "value").alias("surrogate"))
        first = stored(first.select("type", "value", "surrogate"), "surrogates")
        left = stored(left.join(first, ["type", "value"], "left_anti"), "collisions")
        done = first if done is None else done.unionAll(first)
        attempt += 1
    return done


def _cased(surrogate: Column, name: Column) -> Column:
    """A name's surrogate, in capitals if the name is."""
    return F.when(name == F.upper(name), F.upper(surrogate)).otherwise(surrogate)


def _initial(word: Column, family: Column, key: str) -> Column:
    """Another letter for an initial, the same one for equal family names."""
    letters = F.when(word.rlike(r"^\p{IsCyrillic}"), F.lit("АБВГДЕИКЛМНОПРСТ")).otherwise(F.lit("ABCDEFGHIJKLMNOPRSTVW"))
    others = F.replace(letters, F.substring(word, 1, 1), F.lit(""))
    place = _number(F.sha2(F.concat_ws("\u0001", F.lit(key), word, family), 256), 0) % F.length(others)
    return F.concat(F.substr(others, place + 1, F.lit(1)), F.substring(word, 2, 1))


def _rendered(raw: Column, kind: Column, new: Column, key: str) -> Column:
    """The surrogates in the layout of the original."""
    one = F.get(new, F.lit(0))
    words = _name_words(raw)
    names_before = lambda i: F.size(F.filter(F.slice(words, F.lit(1), i), _is_name))
    person = F.transform(
        words,
        lambda w, i: F.when(_is_name(w), _cased(F.get(new, names_before(i)), w))
        .when(w.rlike(r"^\p{Lu}"), _initial(w, F.element_at(new, -1), key))
        .otherwise(w),
    )
    after = lambda i: F.length(F.regexp_replace(F.substr(raw, i + 2), r"[^0-9A-Za-z]", ""))
    # From the right, so that what comes before the value, such as a country code, stays.
    fill = F.array_join(
        F.transform(
            F.split(raw, ""),
            lambda c, i: F.when(c.rlike("[0-9A-Za-z]") & (after(i) < F.length(one)), F.substr(one, F.length(one) - after(i), F.lit(1))).otherwise(c),
        ),
        "",
    )
    return (
        F.when(kind == "person", F.concat(_title(raw), F.array_join(person, " ")))
        .when(kind.isin("phone", "card", "national_id", "iban"), fill)
        .when(kind == "secret", F.concat(F.regexp_extract(raw, r"^(\w+\s*[=:]\s*[\x22']?)", 1), one))
        .otherwise(one)
    )


def _with_mentions(piece: Column, names: Column) -> Column:
    """A piece of text as ``text`` parts, with names that the document has elsewhere replaced, and whether each was (``hit``)."""

    def replaced(part: Column) -> Column:
        name = F.regexp_extract(part, f"^{NAME}", 0)
        new = F.get(F.filter(names, lambda n: n["value"] == F.lower(name)), F.lit(0))["surrogate"]
        text = F.concat(_cased(new, name), F.substr(part, F.length(name) + 1))
        return F.struct(F.coalesce(text, part).alias("text"), new.isNotNull().alias("hit"))

    whole = F.array(F.struct(piece.alias("text"), F.lit(False).alias("hit")))
    return F.when(F.size(names) > 0, F.transform(F.split(piece, rf"{START}(?=\p{{Lu}})", -1), replaced)).otherwise(whole)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates for personal data in ``text``, and their number in ``n_entities``.

    Finds e-mail and network addresses, phone, card, account and national
    numbers, passwords and access keys, names after a title or beginning with a
    common given name, and all other mentions of these names in the same text. The same
    ``key`` gives the same surrogates for the same corpus. Null texts stay
    null. An existing column ``n_entities`` is replaced.
    """
    docs = docs.drop("n_entities")
    row, found, new, names, out = (free_name(docs, c) for c in ("row", "found", "new", "names", "out"))
    entities = F.coalesce(F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)), F.expr("cast(array() as array<string>)"))
    # Written once: texts are searched once, and those without personal data are never shuffled.
    searched = stored(docs.select("*", F.monotonically_increasing_id().alias(row), entities.alias(found)), "searched-texts")
    some = F.size(found) > 0
    raw = searched.filter(some).select(F.col(row).alias("row"), F.posexplode(found).alias("place", "raw")).withColumn("kind", _kind(F.col("raw")))
    parts = stored(raw.select("*", F.posexplode(_values(F.col("raw"), F.col("kind"))).alias("part", "v")).select("*", "v.*").drop("v"), "entity-parts")
    named = stored(parts.join(distinct_surrogates(parts, key), ["type", "value"]), "named-parts")
    whole = named.groupBy("row", "place", "raw", "kind").agg(F.sort_array(F.collect_list(F.struct("part", "surrogate"))).alias("new"))
    rendered = _rendered(F.col("raw"), F.col("kind"), F.col("new.surrogate"), key)
    per_row = whole.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", rendered.alias("new")))).alias(new))
    # A word that is both a given and a family name counts as the latter.
    mentions = named.filter("kind = 'person'").groupBy("row", "value").agg(F.min(F.struct("type", "surrogate")).alias("first"))
    mentions = mentions.groupBy("row").agg(F.collect_list(F.struct("value", "first.surrogate")).alias(names))
    per_row = stored(per_row.join(mentions, "row", "left").withColumnRenamed("row", row), "row-surrogates")
    known = F.coalesce(F.col(names), F.expr("cast(array() as array<struct<value:string,surrogate:string>>)"))
    entity = lambda b: F.array(F.struct(F.coalesce(b, F.lit("")).alias("text"), b.isNotNull().alias("hit")))
    pieces = F.zip_with(F.split(text, ANY, -1), F.col(f"{new}.new"), lambda a, b: F.concat(_with_mentions(a, known), entity(b)))
    changed = searched.filter(some).join(per_row, row).withColumn(out, F.flatten(pieces)).withColumn(text, F.array_join(F.col(f"{out}.text"), ""))
    return searched.filter(~some).select(*docs.columns, F.lit(0).cast("long").alias("n_entities")).unionAll(
        changed.select(*docs.columns, F.size(F.filter(F.col(f"{out}.hit"), lambda hit: hit)).cast("long").alias("n_entities"))
    )
