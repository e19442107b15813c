"""Reports on revenue, prices, audiences and viewing behaviour.

Functions expect the latest version of each row, as stored in the warehouse or returned by
``keep_latest``, unless they state that the input need not be deduplicated. Rows are aggregated
before window functions are applied, so no window partition holds a device's or an app's raw rows.
"""
