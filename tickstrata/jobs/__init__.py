"""Pipeline stages: load bronze, build and validate, publish, and write the run status.

Every stage fully overwrites its outputs and reads only from upstream stages, so an interrupted
stage can be recovered by rerunning it.
"""
