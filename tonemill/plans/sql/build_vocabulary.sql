SELECT term, term_count, term_index FROM vocabulary
