"""Jobs: load the stored tables, run analyses, perform the writes, return a result.

Every job is a function ``job(spark, tables_dir)`` returning a DataFrame.
:func:`job_catalog` lists them by name for the command line.
"""


import inspect


def _is_job(fn, module) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
        return False
    required = [p.name for p in inspect.signature(fn).parameters.values()
                if p.default is inspect.Parameter.empty]
    return required == ["spark", "tables_dir"]


def job_catalog() -> dict:
    """Every job by name, from the dashboard, landing, exploration, insights, site and streaming modules."""
    from killfeed.plans import dashboard, exploration, insights, site
    from killfeed.streaming import jobs as streaming
    return {name: fn for module in (dashboard, exploration, insights, site, streaming)
            for name, fn in vars(module).items()
            if not name.startswith("_") and _is_job(fn, module)}
