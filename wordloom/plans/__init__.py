"""Jobs over the corpus tables, each taking a session and a data folder."""
