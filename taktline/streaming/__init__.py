"""Structured Streaming jobs that keep the derived tables current."""

from taktline.streaming.jobs import (machine_state_ingest, stream_labor_page_ingest,
                                     stream_machine_board, stream_state_distribution,
                                     stream_station_performance, stream_workbook_refresh)

__all__ = ["machine_state_ingest", "stream_labor_page_ingest", "stream_machine_board",
           "stream_state_distribution", "stream_station_performance", "stream_workbook_refresh"]
