SELECT seq, completion_tokens, prompt_tokens, total_tokens, cached_tokens, reasoning_tokens
FROM feed_writes
