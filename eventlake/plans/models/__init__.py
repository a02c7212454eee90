"""Lead scoring models: conversion propensity (handover to sales) and churn risk."""
