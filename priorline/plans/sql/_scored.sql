scored AS (
    SELECT a.user_id, a.advance_id, a.label, s.score, s.model_version, a.underwritten_at
    FROM anchors a JOIN decision_scores s ON s.advance_id = a.advance_id
    WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)
