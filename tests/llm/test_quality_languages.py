"""Quality rules on clean prose in many languages."""

from progression.llm import quality_rules

# Made-up prose; every sentence differs, so that no rule on repeats applies.
RUSSIAN = """Старый рыбак вышел на озеро рано утром. Он хотел увидеть восход солнца над лесом. Вода была тихая, и птицы ещё спали.
Его внук остался дома, потому что ночью поднялась температура. Бабушка варила чай с малиной и читала вслух длинную сказку. К обеду
лодка вернулась к берегу, полная серебристой рыбы. Соседи помогли вытащить сети, а потом все вместе сели за стол под яблоней."""
POLISH = """Stary rybak wyszedł nad jezioro wcześnie rano. Chciał zobaczyć wschód słońca nad lasem. Woda była cicha, a ptaki jeszcze
spały. Jego wnuk został w domu, ponieważ w nocy miał gorączkę. Babcia gotowała herbatę z malinami i czytała na głos długą bajkę. Po
południu łódź wróciła do brzegu pełna srebrnych ryb. Sąsiedzi pomogli wyciągnąć sieci, a potem wszyscy razem usiedli przy stole."""
CHINESE = """老渔夫清晨就来到湖边。他想看太阳从森林上升起。湖水很平静，鸟儿还在睡觉。他的孙子留在家里，因为夜里发烧了。
奶奶煮了红茶，大声读着一个很长的故事。中午时分，小船满载银色的鱼回到岸边。邻居们帮忙把渔网拉上来，然后大家一起坐在苹果树下吃饭。"""


def test_clean_prose_stays_and_junk_goes(spark):
    junk = " ".join(f"x{i * 37 % 101}q zk{i}" for i in range(60))
    rows = list(enumerate([RUSSIAN, POLISH, CHINESE, junk]))
    got = quality_rules.assess(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "quality.*")
    # Chinese has no gaps, so few words by count: the least number applies to it as to all.
    assert [(r.kept, r.base_failed, r.broken) for r in got.orderBy("doc_id").collect()] == [
        (True, False, []), (True, False, []), (False, True, []), (False, False, ["stop_word_share"])
    ]
