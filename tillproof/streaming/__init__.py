"""Streaming jobs that update a stored table as files arrive and return it once the backlog is processed.

Rows can arrive weeks late and kiosk clocks are unreliable, so no job uses a watermark. Late data is
never dropped, and results don't depend on arrival order, micro-batch boundaries or restarts.
"""
