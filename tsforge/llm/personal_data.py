"""Personal data in texts: strict formats, and spans that several weak labelers agree on.

Addresses and numbers with a checkable format are always reported. Looser
candidates, such as phone numbers without a country code and people's names,
get votes from three labelers: one looks at the format, one at lists of known
names and endings, one at the words before. Expectation maximisation estimates
how reliable each labeler is from how often they agree, without labelled data,
and a logistic classifier of the candidates' features is trained on the
probabilities that follow. Texts are only read by column functions; what is
fitted on the driver are counts of vote and feature combinations, of which
there are a few hundred at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsforge.llm.spans import match_spans, overlaps
from tsforge.session import materialize

KINDS = ["email", "ip", "card", "phone", "number", "name"]

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z.+-])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){2,4}+(?![0-9A-Za-z])"
NAME = r"(?<!\p{L})\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,3}+(?!\p{L})"

#: Forms of personal numbers, and of dates and measures that look like them.
PERSONAL_NUMBER = r"^\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
OTHER_NUMBER = r"^[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}$|^[0-9]{2,3}(\x20[0-9]{3})+$"
#: Frequent given names in English, French, German, Portuguese and Spanish.
GIVEN_NAMES = [
    "Ahmed", "Alberto", "Alejandro", "Alexander", "Alice", "Amanda", "Amélie", "Ana", "Andrea", "Andreas", "Andrew",
    "Angela", "Anna", "Anne", "Antoine", "Antonio", "António", "Barbara", "Beatriz", "Benjamin", "Bernd", "Birgit", "Brian",
    "Bruno", "Camille", "Carla", "Carlos", "Carmen", "Carol", "Catarina", "Catherine", "Charles", "Charlotte", "Chloé",
    "Christian", "Christine", "Christopher", "Claire", "Claudia", "Cristina", "Daniel", "David", "Deborah", "Diana", "Diego",
    "Diogo", "Dominique", "Donald", "Dorothy", "Edward", "Elena", "Elizabeth", "Emily", "Emma", "Eric", "Fatima", "Felix",
    "Fernanda", "Fernando", "Filipe", "Florian", "Francisco", "Frank", "François", "Françoise", "Friedrich", "Gabriel",
    "George", "Gerhard", "Gonçalo", "Guillaume", "Hannah", "Hans", "Heike", "Helen", "Helena", "Henry", "Hugo", "Inês",
    "Isabel", "Isabelle", "Jacques", "James", "Jan", "Javier", "Jean", "Jennifer", "Jessica", "Joana", "John", "Jonas",
    "Jorge", "Joseph", "José", "João", "Juan", "Julia", "Julie", "Julien", "Jürgen", "Karen", "Karin", "Karl", "Katharina",
    "Kevin", "Klaus", "Laura", "Lea", "Linda", "Lisa", "Louis", "Lucas", "Lucía", "Luis", "Lukas", "Luís", "Madeleine",
    "Manuel", "Manuela", "Margaret", "Maria", "Mariana", "Marie", "Mark", "Markus", "Marta", "Martin", "Mary", "María",
    "Mateo", "Matthew", "Maximilian", "Michael", "Michel", "Miguel", "Mohamed", "Monika", "Nancy", "Nathalie", "Nicolas",
    "Nicole", "Nuno", "Olivia", "Olivier", "Pablo", "Patricia", "Paul", "Paula", "Paulo", "Pedro", "Peter", "Petra",
    "Philippe", "Pierre", "Rafael", "Rebecca", "Ricardo", "Richard", "Robert", "Rosa", "Ruth", "Sabine", "Samuel", "Sandra",
    "Sara", "Sarah", "Sebastian", "Sergio", "Sofia", "Sophie", "Stefan", "Stephen", "Steven", "Susan", "Susanne", "Teresa",
    "Thierry", "Thomas", "Tiago", "Ursula", "Valérie", "Werner", "William", "Wolfgang"]
#: Endings of mail hosts: those of countries have two letters, these are the common others.
MAIL_ENDINGS = "^(?:[a-z]{2}|com|edu|gov|info|mil|net|org)$"
#: Words that announce personal data, or something else, right before a span.
ANNOUNCED = r"(?i)\b(?:call|card|cell|contact|fax|from|mail|mobile|mr|mrs|ms|name|phone|ssn|tel|visa)\b[^A-Za-z]*$"
OTHER = r"(?i)\b(?:chapter|invoice|isbn|item|order|page|section|table|total|version)\b[^A-Za-z]*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(F.reverse(digits), at, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(at % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.when(F.length(digits) <= 19, passes_luhn(digits)).otherwise(False)


def _described(kind: str, spans: Column, given_names: Sequence[str] = ()) -> Column:
    """Spans with the labelers' votes (1, 0 or -1) and the features of the classifier."""
    def describe(span: Column) -> Column:
        value, before = span["value"], span["before"]
        if kind == "number":
            form = F.when(value.rlike(PERSONAL_NUMBER), 1).when(value.rlike(OTHER_NUMBER), -1).otherwise(0)
        else:
            form = F.lit(0 if kind == "name" else 1)
        if kind == "name":
            known = F.when(F.substring_index(value, " ", 1).isin(*given_names), 1).otherwise(-1)
        elif kind == "email":
            known = F.when(F.lower(F.substring_index(value, ".", -1)).rlike(MAIL_ENDINGS), 1).otherwise(-1)
        else:
            known = F.lit(0)
        context = F.when(before.rlike(ANNOUNCED), 1).when(before.rlike(OTHER), -1).otherwise(0)
        size = F.least(F.length(_digits(value)) / 3, F.lit(6)).cast("int")
        return F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), span["start"].alias("start"),
            span["end"].alias("end"), F.array(form, known, context).alias("votes"),
            F.array(F.lit(f"kind {kind}"), F.concat(F.lit("form "), form), F.concat(F.lit("known "), known),
                    F.concat(F.lit("context "), context), F.concat(F.lit("digits "), size)).alias("features"))
    return F.transform(spans, describe)


def estimate_labels(votes: dict[tuple, float], rounds: int = 100) -> dict[tuple, float]:
    """Probability that a span is personal data for each combination of votes.

    ``votes`` counts the combinations. Labelers are taken as independent given
    the truth; the estimate starts from the majority.
    """
    truth = {v: (1 + sum(x > 0 for x in v)) / (2 + sum(x != 0 for x in v)) for v in votes}
    for _ in range(rounds if votes else 0):
        weight = {c: sum(n * (truth[v] if c else 1 - truth[v]) for v, n in votes.items()) for c in (0, 1)}
        share = [{(c, x): (0.1 + sum(n * (truth[v] if c else 1 - truth[v]) for v, n in votes.items() if v[i] == x))
                  / (0.3 + weight[c]) for c in (0, 1) for x in (-1, 0, 1)} for i in range(len(next(iter(votes))))]
        total = weight[0] + weight[1]
        for v in votes:
            odds = math.log((weight[1] + 1) / (total + 2)) - math.log((weight[0] + 1) / (total + 2))
            odds += sum(math.log(s[1, x]) - math.log(s[0, x]) for s, x in zip(share, v))
            truth[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def train_classifier(rows: list[tuple[tuple[str, ...], float, float]], rounds: int = 500) -> dict[str, float]:
    """Weights of a logistic classifier from ``(features, count, probability)`` rows, by gradient steps."""
    weights = {name: 0.0 for features, _, _ in rows for name in features}
    total = sum(n for _, n, _ in rows) or 1.0
    for _ in range(rounds):
        slope = {name: 1e-4 * w for name, w in weights.items()}
        for features, n, truth in rows:
            odds = sum(weights[name] for name in features)
            miss = (1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))) - truth) * n / total
            for name in features:
                slope[name] += miss
        for name, s in slope.items():
            weights[name] -= 2.0 * s
    return weights


def find_personal_data(docs: DataFrame, given_names: Sequence[str] = GIVEN_NAMES) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``. Mail addresses, IPv4 addresses, card
    numbers with a right check digit and international phone numbers are always
    reported; other numbers and names where the trained classifier finds them
    likelier than not, and outside the former. ``given_names`` are known first words
    of people's names, for corpora in other languages. Returns ``(doc_id, known, spans)``:
    arrays of ``kind``, ``start`` and ``end`` in code points, by kind in the order
    of ``KINDS`` and then start. Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    count = F.length
    strict = [
        _described("email", match_spans(text, EMAIL)),
        _described("ip", F.filter(match_spans(text, IP), lambda s: s["value"].rlike(rf"^{part}\.{part}\.{part}\.{part}$"))),
        _described("card", F.filter(match_spans(text, CARD), _is_card)),
        _described("phone", F.filter(match_spans(text, PHONE), lambda s: count(_digits(s["value"])).between(9, 15))),
    ]
    loose = [_described("number", match_spans(text, NUMBER)), _described("name", match_spans(text, NAME), given_names)]
    found = docs.select("doc_id", F.concat(*strict).alias("known"), F.concat(*loose).alias("loose"))
    found = materialize(found.withColumn("loose", F.filter("loose", lambda s: ~overlaps(F.col("known"), s))))

    counts = found.select(F.explode(F.concat("known", "loose")).alias("s")).groupBy("s.votes", "s.features").count()
    rows = [(tuple(r["votes"]), tuple(r["features"]), float(r["count"])) for r in counts.toLocalIterator()]
    votes: dict[tuple, float] = {}
    for v, _, n in rows:
        votes[v] = votes.get(v, 0.0) + n
    truth = estimate_labels(votes)
    weights = train_classifier([(f, n, truth[v]) for v, f, n in sorted(rows)])
    table = F.create_map(*(F.lit(x) for pair in sorted(weights.items()) for x in pair)) if weights else None

    def likely(span: Column) -> Column:
        if table is None:
            return F.lit(False)
        return F.aggregate(span["features"], F.lit(0.0), lambda total, name: total + F.element_at(table, name)) > 0

    def plain(spans: Column) -> Column:
        rows = F.array_sort(F.transform(spans, lambda s: F.struct(s["rank"], s["start"], s["end"], s["kind"])))
        return F.transform(rows, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", plain(F.col("known")).alias("known"),
                        plain(F.concat("known", F.filter("loose", likely))).alias("spans"))
