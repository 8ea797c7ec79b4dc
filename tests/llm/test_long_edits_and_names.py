import pytest

from edupanel.llm import packing, pseudonyms, token_ids, token_trees


def test_leaves_split_where_a_text_grows():
    encoder = token_ids.text_encoder(packing.word_tokenizer_file())
    text = "some words to begin with " * 200
    (tree,) = token_trees.TokenTree.build([text], encoder)
    for i in range(5000):
        text = tree.edit(text, 700, 0, f"new{i % 7} ")
        if i % 500 == 0:
            tree.recount([text], [tree], encoder)
    tree.recount([text], [tree], encoder)
    text = tree.edit(text, 900, 2, "x")
    assert tree.recount([text], [tree], encoder)[0] <= 4 * token_trees.LEAF_CHARS
    (fresh,) = token_trees.TokenTree.build([text], encoder)
    assert tree.tokens == fresh.tokens and tree.ends[-1] == len(text)


def test_pseudonyms_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([("call 555-123-4567", 1, 2, 3)], "text string, found int, _found int, new int")
    out = pseudonyms.pseudonymize(rows, "a key made up for the test").first()
    assert out[1:] == (1, 2, 3, 1) and "555-123-4567" not in out.text


def test_pseudonyms_need_a_key(spark, sf_tiny):
    with pytest.raises(ValueError, match=pseudonyms.KEY_SETTING):
        pseudonyms.pseudonymized_documents(spark, sf_tiny)
