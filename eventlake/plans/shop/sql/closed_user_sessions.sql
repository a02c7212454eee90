SELECT * FROM ${browsing_sessions} WHERE session_end <= ${views_watermark}
