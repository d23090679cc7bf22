"""Quality measures against plain recounts."""

import random
import re

import pytest

from adpulse.llm import quality
from adpulse.llm.vocabularies import vocabulary_path


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    windows = [words[i:i + 5] for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def made_texts():
    rnd = random.Random(2)
    texts = [None, "", "  \n\n ", "é\x85ü \x1cß", "a b c d e a b c d e x", "one line\none line\n one line\n\n\n"]
    for _ in range(60):
        texts.append("".join(rnd.choice(["go ", "up\n", "Straße ", "#*$ ", "東京\t", "a|b ", "<p> "]) for _ in range(rnd.randint(1, 90))))
    return [*texts, "word " * 20_000, texts[-1]]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("piece_bpe_32k.model")


def test_measures_match_a_recount(spark, path):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = sorted(quality.text_quality(docs, path).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts, strict=True):
        if len(text or "") < 10_000:
            assert tuple(row[1:7]) == recount(text), text
        assert not (row.kept and row.base_failed)
    kept = quality.keep_good_texts(docs, path)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r.doc_id for r in rows if r.kept]
    assert quality.text_quality(docs.limit(0), path).count() == 0


def test_the_vocabulary_tells_prose_from_encoded_text(path):
    with open(path, "rb") as file:
        vocabulary = quality.Vocabulary(file.read())
    prose = ("The committee met on Monday to discuss the new bridge over the river, which will open in spring. "
             "Several members asked how much it would cost and who would pay for the roads on either side.")
    rnd = random.Random(4)
    encoded = " ".join("".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789+/", k=60)) for _ in range(12))
    foreign = "Комитет собрался в понедельник чтобы обсудить новый мост через реку который откроется весной этого года"
    assert quality.judge(prose.encode(), vocabulary, quality.BANDS)[2]
    assert quality.judge(foreign.encode(), vocabulary, quality.BANDS)[2]
    assert not quality.judge(encoded.encode(), vocabulary, quality.BANDS)[2]


PROSE = {
    "cyrillic": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны "
                "поступать в отношении друг друга в духе братства.",
    "greek": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική "
             "και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
    "hebrew": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו "
              "ברוח של אחווה.",
    "arabic": "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء.",
    "devanagari": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन "
                  "प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।",
    "thai": "มนุษย์ทั้งปวงเกิดมามีอิสระและเสมอภาคกันในศักดิ์ศรีและสิทธิ ต่างมีเหตุผลและมโนธรรม และควรปฏิบัติต่อกันด้วยเจตนารมณ์แห่งภราดรภาพ",
    "hangul": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 "
              "정신으로 행동하여야 한다.",
    "cjk": "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。"
           "すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。",
}
#: Letters that the made-up broken texts of a script are drawn from.
LETTERS = {"cyrillic": (0x410, 0x450), "devanagari": (0x905, 0x94D), "thai": (0xE01, 0xE2F), "hangul": (0xAC00, 0xD7A4), "cjk": (0x4E00, 0x9FA6)}
#: Character sets that UTF-8 text is wrongly read as.
WRONG = {"greek": "iso8859_7", "hebrew": "cp1255", "arabic": "cp1251", "cyrillic": "cp1251", "cjk": "gbk"}


@pytest.fixture(scope="module")
def fits(path):
    with open(path, "rb") as file:
        vocabulary = quality.Vocabulary(file.read())

    def run(text):
        words = text.encode().split()
        return vocabulary.fit(words, sum(len(w.decode()) for w in words)).within(quality.BANDS[quality.script_of(text.encode())])

    return run


@pytest.mark.parametrize("script", PROSE)
def test_prose_of_each_script_is_told_from_broken_text(fits, script):
    # The broken texts are made up for the test from clean prose.
    prose, rnd = PROSE[script], random.Random(3)
    assert quality.script_of(prose.encode()) == script and fits(prose)
    assert not fits(prose.encode().decode("latin-1"))
    if script in WRONG:
        assert not fits(prose.encode().decode(WRONG[script], "ignore"))
    if script in LETTERS:
        assert not fits("".join(chr(rnd.randrange(*LETTERS[script])) if c.isalpha() else c for c in prose))


def test_other_scripts_and_random_characters(fits):
    rnd = random.Random(8)
    assert fits("የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።")
    assert fits("Μῆνιν ἄειδε θεὰ Πηληϊάδεω Ἀχιλῆος οὐλομένην, ἣ μυρί᾽ Ἀχαιοῖς ἄλγε᾽ ἔθηκε, πολλὰς δ᾽ ἰφθίμους ψυχὰς Ἄϊδι προΐαψεν ἡρώων")
    for first, end in ((0x80, 0xD800), (0x1200, 0x2E00), (0xA000, 0xABFF)):
        assert not fits(" ".join("".join(chr(rnd.randrange(first, end)) for _ in range(6)) for _ in range(80)))
