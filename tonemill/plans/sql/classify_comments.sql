SELECT comment_id, margin, prediction FROM scored_comments
