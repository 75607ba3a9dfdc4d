SELECT line_no, source_word, translated_text, status FROM line_pairs
