-- Unlabelled comments with their raw body.
SELECT comment_id, body FROM comments WHERE pred_label IS NULL
