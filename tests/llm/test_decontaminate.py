from encore.llm.decontaminate import contained_items

ITEM = "A train leaves Boston at 9 and drives 120 km to reach Albany before Peter has walked 7 miles from the old bridge"
OTHER = ITEM.replace("Boston", "Lyon").replace("120", "85").replace("Peter", "Maria").replace("7", "3")


def test_items_are_found_with_other_values_but_not_with_mixed_ones(frame):
    filler = "some quite ordinary words that stand around the passage "
    mixed = "Anna paid 5 euros and 5 cents while Anna waited 5 days so Anna still owes 5 more to everybody in the town"
    docs = frame([
        (1, filler * 3 + ITEM + " " + filler), (2, filler + OTHER.upper().replace("BOSTON", "Boston")), (3, filler + OTHER), (4, filler * 50),
        (5, None), (6, ""), (7, "A train"), (8, " ".join(ITEM.split()[:9])), (9, ITEM), (9, ITEM), (None, ITEM),
        (10, mixed.replace("5", "8").replace("Anna", "Olga")), (11, mixed.replace("5", "8", 1).replace("5", "6", 1)), (12, (filler * 4000) + ITEM),
    ])
    items = frame([(70, ITEM), (71, None), (72, "too short"), (73, mixed), (None, ITEM), (70, ITEM)], "item_id long, text string")
    found = contained_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 70), (2, 70), (3, 70), (9, 70), (None, 70), (10, 73), (12, 70)}
    assert contained_items(docs.where("false"), items).count() == 0
    assert contained_items(docs, items.where("false")).count() == 0


def test_one_edited_value_costs_only_its_own_windows(frame):
    words = [f"word{i}" for i in range(60)]
    words[10] = words[40] = "12"
    words[25] = words[50] = "Peter"
    item = " ".join(words)
    docs = frame([(1, item.replace("12", "13", 1)), (2, item.replace("Peter", "Petre", 1)), (3, item.replace(" 12 ", " 7 ").replace("Peter", "Olga", 1))])
    found = contained_items(docs, frame([(70, item)], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.share * 56) for r in found} == {1: 51, 2: 51, 3: 51}


def test_letter_case_and_names_that_start_sentences_do_not_hide_an_item(frame):
    names = "At noon Anna Maria Smith and John Paul Jones of New York met Peter Brown near the Old Town Hall in Évian où l'été"
    starts = "Peter buys six red apples. Peter eats two of them. Peter sells the rest at noon. How many did he sell then?"
    docs = frame([(1, names.lower()), (2, names.upper()), (3, starts.replace("Peter", "Maria")), (4, starts.replace("Peter", "Maria").lower()), (5, "ALL OF THESE WORDS ARE LOUD BUT NONE OF THEM BELONGS TO ANY ITEM")])
    items = frame([(70, names), (71, starts), (72, "EVERY WORD OF THIS ITEM HAS ONLY CAPITAL LETTERS")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(1, 70), (2, 70), (3, 71), (4, 71)}
