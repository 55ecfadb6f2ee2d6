"""Replay a whole journal with the same result as applying its writes serially in `seq` order.

A write's validation result depends only on changes made by earlier writes. Replay therefore
computes all changes speculatively and iterates to a fixed point:

1. each write reads the rows it needs as of its own `seq`, from the stored tables plus the
   speculative changes so far (`history`);
2. the standard rules validate the writes, and accepted writes produce changes (`effects`);
3. writes whose inputs were affected by the latest corrections are re-evaluated (`settle`).

Each pass corrects the earliest incorrect change, so the iteration terminates with the serial
result. Only the first pass processes the whole journal. The number of passes depends on the
longest dependency chain between writes, such as sign-up, launch, pledge, request, decision.
"""
