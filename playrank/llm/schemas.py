"""Input table schemas for the text processing jobs."""

from playrank.sources.schemas import INT, LONG, TEXT, define_table

DOCUMENTS = define_table(
    "documents", doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
# Most jobs only need these columns of the documents table.
DOCUMENT_TEXTS = define_table(DOCUMENTS.name, doc_id=LONG, text=TEXT)
TOXICITY_LABELS = define_table("labels", doc_id=LONG, toxic=INT)
BENCHMARK = define_table("benchmark", item_id=LONG, text=TEXT)
PAGES = define_table("pages", page_id=LONG, url=TEXT, html=TEXT)
CONVERSATIONS = define_table(
    "conversations", conv_id=LONG, turn=LONG, role=TEXT, text=TEXT
)
