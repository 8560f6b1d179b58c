{{flagged_rows}}
